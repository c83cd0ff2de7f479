"""Extract code, formulas and sections from Markdown pages. Each page is one row, so no shuffle is needed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from recordloom.functions import markdown
from recordloom.functions.arrays import fill_forward
from recordloom.functions.rules import let
from recordloom.functions.text import (
    interleave,
    null_if_empty,
    replace,
    replace_matches,
    trim,
    strip_byte_order_mark,
)

MAX_HEADING_LEVEL = 5
MAX_OUTLINE_LEVEL = 4

# The lookahead only tries the formula pattern just before a dollar sign, which halves the matching time.
_FORMULA_PATTERN = rf"(?s)(?=.\$)(?:{markdown.FORMULA})"
_PLACEHOLDER_PATTERN = r"MATH(0|[1-9][0-9]{0,8})TOKEN"
_SECTION_PADDING = " \t\n"


def extract_code(pages: DataFrame) -> DataFrame:
    """Return one row per code snippet with its original text, numbered from 0: fenced blocks, then inline spans."""

    def parse_fenced_block(block: Column) -> Column:
        # The closing fence repeats the indent and marker, so its length is the language's offset in the first line.
        first_line = substring_index(block, "\n", 1)
        last_line = substring_index(block, "\n", -1)
        return _code_struct(
            "fenced",
            null_if_empty(trim(substr(first_line, length(last_line) + 1))),
            block,
        )

    def parse_inline_span(span: Column) -> Column:
        return _code_struct("inline", lit(None).cast("string"), markdown.unmask(span))

    blocks = markdown.fenced_blocks(col("body"))
    spans = regexp_extract_all(
        markdown.mask_fenced_code(col("body")), lit(markdown.INLINE_CODE), 0
    )
    snippets = posexplode(
        concat(
            transform(blocks, parse_fenced_block), transform(spans, parse_inline_span)
        )
    ).alias("code_no", "code")
    return pages.select("file_id", snippets).select("file_id", "code_no", "code.*")


def extract_math(pages: DataFrame) -> DataFrame:
    """Return one row per formula outside code, numbered from 0."""
    formulas = posexplode(_find_formulas(_mask_code_for_formulas(col("body")))).alias(
        "formula_no", "math"
    )
    formulas_df = pages.filter(col("body").contains("$")).select("file_id", formulas)
    return formulas_df.select(
        "file_id",
        "formula_no",
        "math.is_display",
        trim(col("math.source")).alias("formula"),
    )


def extract_formulas(pages: DataFrame, text_col: str) -> DataFrame:
    """Replace formulas outside code in ``text_col`` with numbered placeholders and add them as the ``math`` array."""

    def build_placeholder(match: Column, index: Column) -> Column:
        return concat(match["lead"], lit("MATH"), index.cast("string"), lit("TOKEN"))

    masked_df = pages.withColumn("_masked", _mask_code_for_formulas(col(text_col)))
    masked_df = masked_df.withColumn("math", _find_formulas(col("_masked")))
    replaced_text = interleave(
        split("_masked", _FORMULA_PATTERN), transform("math", build_placeholder)
    )
    formulas = transform("math", lambda match: match.dropFields("lead"))
    return masked_df.withColumns(
        {text_col: markdown.unmask(substr(replaced_text, lit(2))), "math": formulas}
    ).drop("_masked")


def restore_formulas(text: Column, formulas: Column) -> Column:
    """Replace the placeholders inserted by ``extract_formulas`` with their original formulas."""

    def resolve_placeholder(placeholder: Column, _: Column) -> Column:
        formula = get(
            formulas, regexp_extract(placeholder, _PLACEHOLDER_PATTERN, 1).cast("int")
        )
        delimiter = when(formula["is_display"], "$$").otherwise("$")
        return coalesce(concat(delimiter, formula["source"], delimiter), placeholder)

    return replace_matches(text, _PLACEHOLDER_PATTERN, resolve_placeholder)


def split_sections(pages: DataFrame, depth: int = MAX_HEADING_LEVEL) -> DataFrame:
    """Explode each page's body into one row per section, with its number, level, ``title`` and ``section_text``.

    Headings deeper than ``depth`` are treated as ordinary text.
    """
    return _drop_empty_preamble(
        pages.select(
            *pages.drop("body").columns, inline(_parse_sections(col("body"), depth))
        )
    )


def build_outline(pages: DataFrame) -> DataFrame:
    """Split pages into sections, adding ``parent_no`` and ``in_outline``.

    A section's parent is the nearest preceding heading with a lower level number.
    """

    def with_parents(sections: Column) -> Column:
        def last_heading_up_to(level: int) -> Column:
            return fill_forward(
                transform(
                    sections,
                    lambda section: when(
                        section["heading_level"].between(1, level),
                        section["section_no"],
                    ),
                )
            )

        def assign_parents(last_headings: Column) -> Column:
            return transform(
                sections,
                lambda section, i: section.withField(
                    "parent_no",
                    get(get(last_headings, section["heading_level"] - 2), i),
                ),
            )

        return let(
            array(*map(last_heading_up_to, range(1, MAX_HEADING_LEVEL))), assign_parents
        )

    linked_sections = let(_parse_sections(col("body"), MAX_HEADING_LEVEL), with_parents)
    sections_df = pages.select(*pages.drop("body").columns, inline(linked_sections))
    in_outline = col("heading_level").between(1, MAX_OUTLINE_LEVEL)
    return _drop_empty_preamble(sections_df).withColumn("in_outline", in_outline)


def _code_struct(kind: str, language: Column, text: Column) -> Column:
    return struct(
        lit(kind).alias("code_kind"),
        language.alias("code_language"),
        text.alias("code_text"),
    )


def _mask_code_for_formulas(text: Column) -> Column:
    """Mask code in the text and prepend a space so that every formula has a preceding character."""
    return concat(lit(" "), markdown.mask_code(text))


def _find_formulas(masked_text: Column) -> Column:
    """Return each formula's ``lead`` (the preceding character, consumed by the pattern), kind and ``source``."""

    def parse_formula(match: Column) -> Column:
        is_display = substring(match, 2, 2) == "$$"
        delimiter_length = when(is_display, 2).otherwise(1)
        source = markdown.unmask(
            substr(
                match, 2 + delimiter_length, length(match) - 1 - 2 * delimiter_length
            )
        )
        return struct(
            substring(match, 1, 1).alias("lead"),
            is_display.alias("is_display"),
            source.alias("source"),
        )

    return transform(
        regexp_extract_all(masked_text, lit(_FORMULA_PATTERN), 0), parse_formula
    )


def _parse_sections(body: Column, depth: int) -> Column:
    """Split the body at headings outside fenced code. Section 0 is the text before the first heading."""

    def parse_section(masked_text: Column, section_no: Column) -> Column:
        has_heading = section_no > 0
        level = length(regexp_extract(substring(masked_text, 1, depth), r"\A#*", 0))
        heading = substring_index(masked_text, "\n", 1)
        text = when(has_heading, substr(masked_text, length(heading) + 1)).otherwise(
            masked_text
        )
        return struct(
            section_no.alias("section_no"),
            level.alias("heading_level"),
            when(
                has_heading,
                trim(markdown.unmask(substr(heading, level + 1)), _SECTION_PADDING),
            ).alias("title"),
            trim(markdown.unmask(text), _SECTION_PADDING).alias("section_text"),
        )

    normalized_body = concat(
        lit("\n"), replace(strip_byte_order_mark(body), ("\r\n", "\n"))
    )
    return transform(
        split(
            markdown.mask_fenced_code(normalized_body), rf"\n(?=#{{1,{depth}}}[ \t])"
        ),
        parse_section,
    )


def _drop_empty_preamble(sections: DataFrame) -> DataFrame:
    return sections.filter((col("section_no") > 0) | (col("section_text") != ""))

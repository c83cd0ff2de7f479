"""Column expressions for parsing links, code, formulas and search terms in Markdown.

The formula, heading and link patterns must ignore code, but the code must be recoverable unchanged. Within code, the
characters those patterns match are therefore masked with two-character escape sequences that they treat as plain
text. Masking is reversible for any input, runs in linear time, and needs no placeholders or offsets.
"""

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_position,
    concat,
    concat_ws,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from recordloom.functions.rules import first_matching_label, let
from recordloom.functions.text import null_if_empty, replace, replace_matches, trim

PAGE_SUFFIX = ".md"

# Patterns for the sites' Markdown syntax: inline links, link classes, code fences, inline code and formulas.
# Use a dot with (?s) to match any character; in Java this is much faster than a character class such as [\s\S].
LINK = r"\]\(<?([^)\n]+?)>?\)"
EXTERNAL_TARGET = r"(?i)\A(https?|mailto):"
SOURCE_FILE = r"(?i)(\.(cs|csproj|slnx|sql|txt|ps1|sh|ya?ml|json|xml)|/(Dockerfile|apt-install-retry))\z"
FENCE = r"\A[ \t]*(`{3,}|~{3,})\z"
INLINE_CODE = r"(?s)(`+).*?\1"
FORMULA = r"(?s)(^|[^\\])\$\$(.*?)\$\$|(^|[^\\])\$([^\n$]+?)\$"

# A single Chinese character, or a sequence of other letters and numbers.
TERM = r"[\u4e00-\u9fff]|[\p{L}\p{N}&&[^\u4e00-\u9fff]]+"

_BEFORE_FENCE = r"\n(?=[ \t]*+(?:```|~~~))"
_ESCAPE = "\x1a"
_ESCAPED_ESCAPE = (_ESCAPE, f"{_ESCAPE}e")
_MASKS = [
    ("`", f"{_ESCAPE}t"),
    ("$", f"{_ESCAPE}d"),
    ("\n", f"{_ESCAPE}n"),
    ("]", f"{_ESCAPE}b"),
]
_CLOSER_TAG = f"{_ESCAPE}<([^>]*)>"
_TAGGED_BLOCK = rf"(?s){_CLOSER_TAG}[^\n]*\n.*?\n(?:{_CLOSER_TAG})?\1(?![^\n])"


def extract_link_targets(body: Column) -> Column:
    """Extract the raw targets of all inline links in order, including those in code and images."""
    return regexp_extract_all(body, lit(LINK), 1)


def clean_target(raw_target: Column) -> Column:
    """Strip surrounding whitespace and angle brackets from a link target."""
    return regexp_replace(trim(raw_target), r"\A<|>\z", "")


def target_path(target: Column) -> Column:
    """Return the part of a link target before the first ``#``."""
    return substring_index(target, "#", 1)


def target_fragment(target: Column) -> Column:
    """Return the text after a link target's first ``#``, up to any second one, or null if missing or empty."""
    return null_if_empty(get(split(target, "#"), 1))


def link_class(target: Column) -> Column:
    """Classify a link target as external, anchor, source (a source file) or other."""
    return first_matching_label(
        {
            "external": target.rlike(EXTERNAL_TARGET),
            "anchor": target.startswith("#"),
            "source": target_path(target).rlike(SOURCE_FILE),
            "other": lit(True),
        }
    )


def fenced_blocks(text: Column) -> Column:
    """Extract fenced code blocks, including their opening and closing lines.

    A block opens at a line that starts with a fence, and closes at the first line that is exactly that fence, with
    the same indentation and at least one line in between. An unclosed fence may be treated as a shorter fence.
    """
    blocks = regexp_extract_all(_tag_opening_fences(text), lit(_TAGGED_BLOCK), 0)
    return transform(blocks, lambda block: unmask(_strip_closer_tags(block)))


def mask_fenced_code(text: Column) -> Column:
    """Mask each fenced code block, collapsing it into a single line that the Markdown patterns ignore."""

    def mask_block(block: Column, _: Column) -> Column:
        return replace(_strip_closer_tags(block), *_MASKS)

    return let(
        _tag_opening_fences(text),
        lambda tagged_text: replace_matches(tagged_text, _TAGGED_BLOCK, mask_block),
    )


def mask_code(text: Column) -> Column:
    """Mask fenced code blocks, then inline code spans."""

    def mask_span(span: Column, _: Column) -> Column:
        return replace(span, *_MASKS)

    return let(
        mask_fenced_code(text),
        lambda masked_text: replace_matches(masked_text, INLINE_CODE, mask_span),
    )


def unmask(masked_text: Column) -> Column:
    """Restore masked text. Also works on any substring that does not split a code block or span."""
    return replace(
        masked_text,
        *((mask, character) for character, mask in [*_MASKS, _ESCAPED_ESCAPE]),
    )


def extract_terms(text: Column) -> Column:
    """Tokenize text into search terms, preserving order and case."""
    return regexp_extract_all(text, lit(TERM), 0)


def _tag_opening_fences(text: Column) -> Column:
    """Escape the text and tag each candidate opening line with the longest fence that would close it.

    Without tags, the regex would scan to the end of the page for every unclosed fence, which takes minutes on a
    long page with CRLF line endings. A match that starts at a tag always succeeds. The text is split only before
    lines that start with a fence, so other lines add no overhead.
    """

    def tag_segments(segments: Column) -> Column:
        first_lines = transform(segments, lambda piece: substring_index(piece, "\n", 1))
        return let(
            let(first_lines, _last_fence_positions),
            lambda closers: transform(segments, partial(_add_closer_tag, closers)),
        )

    return array_join(
        let(split(replace(text, _ESCAPED_ESCAPE), _BEFORE_FENCE), tag_segments), "\n"
    )


def _last_fence_positions(lines: Column) -> Column:
    """Return each distinct fence-only line with the index of its last occurrence."""

    def find_last_occurrence(fence: Column) -> Column:
        position = size(lines) - array_position(reverse(lines), fence)
        return struct(fence.alias("fence"), position.alias("position"))

    return transform(
        array_distinct(F.filter(lines, lambda line: line.rlike(FENCE))),
        find_last_occurrence,
    )


def _add_closer_tag(closers: Column, piece: Column, position: Column) -> Column:
    min_closer_position = position + when(piece.contains("\n"), 1).otherwise(2)
    candidates = F.filter(
        closers,
        lambda closer: piece.startswith(closer["fence"])
        & (closer["position"] >= min_closer_position),
    )
    return concat_ws(
        "", concat(lit(f"{_ESCAPE}<"), array_max(candidates)["fence"], lit(">")), piece
    )


def _strip_closer_tags(block: Column) -> Column:
    return regexp_replace(block, _CLOSER_TAG, "")

"""Format conversations of typed content parts as training text, with loss spans and attachment references.

A turn is serialized as ``<|im_start|>role``, a newline, its parts on separate lines, and ``<|im_end|>``. Text parts
are rendered inline; an image, an audio clip or a document becomes a placeholder such as ``<|image|>``, which the
trainer expands to the recorded number of tokens. Every control token starts with ``<|``. Text is escaped by inserting
a backslash between those two characters (one more, if there are backslashes already), which prevents control token
injection and is reversible. Roles are percent-encoded. Only built-in Spark functions are used.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    greatest,
    left,
    length,
    lit,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from recordloom.functions.rules import let
from recordloom.plans.scans import with_row_number

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"
SEGMENT_TURNS = 512
ATTACHMENT_KINDS = ("image", "audio", "document")
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "bigint",
    "height": "bigint",
    "duration_ms": "bigint",
    "pages": "bigint",
}


class PartVisitor(ABC):
    """Builds a column expression for a content part by combining one expression per part type."""

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. An unknown or null type is treated as text."""
        kind = part["type"]
        attachment = when(kind == "image", self.image(part)).when(
            kind == "audio", self.audio(part)
        )
        return attachment.when(kind == "document", self.document(part)).otherwise(
            self.text(part)
        )

    @abstractmethod
    def text(self, part: Column) -> Column:
        """Return the expression for a text part, which has ``text``."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """Return the expression for an image part, which has ``uri``, ``width`` and ``height``."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """Return the expression for an audio part, which has ``uri`` and ``duration_ms``."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """Return the expression for a document part, which has ``uri`` and ``pages``."""


class PlaceholderVisitor(PartVisitor):
    """Renders a part as escaped text or as an attachment placeholder."""

    def text(self, part: Column) -> Column:
        return escape(coalesce(part["text"], lit("")))

    def image(self, part: Column) -> Column:
        return lit("<|image|>")

    def audio(self, part: Column) -> Column:
        return lit("<|audio|>")

    def document(self, part: Column) -> Column:
        return lit("<|document|>")


@dataclass(frozen=True)
class TokenCountVisitor(PartVisitor):
    """Counts the tokens a placeholder expands to. A missing or non-positive size counts as one unit."""

    patch_pixels: int = 28
    audio_frame_ms: int = 40
    tokens_per_page: int = 256

    def text(self, part: Column) -> Column:
        return lit(0)

    def image(self, part: Column) -> Column:
        return _count_units(part["width"], self.patch_pixels) * _count_units(
            part["height"], self.patch_pixels
        )

    def audio(self, part: Column) -> Column:
        return _count_units(part["duration_ms"], self.audio_frame_ms)

    def document(self, part: Column) -> Column:
        return _count_units(part["pages"], 1) * self.tokens_per_page


def make_content_part(kind: str, **values: Column) -> Column:
    """Build a content part struct of the given kind, with unspecified ``PART_FIELDS`` set to null."""
    values = {"type": lit(kind), **values}
    return struct(
        *(
            values.get(name, lit(None)).cast(type_).alias(name)
            for name, type_ in PART_FIELDS.items()
        )
    )


def escape(text: Column) -> Column:
    """Escape every sequence that could start a control token."""
    return regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, r"<\\(\\*\|)", "<$1")


def format_chats(
    messages: DataFrame,
    token_counter: TokenCountVisitor = TokenCountVisitor(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format ``messages`` (``conv_id``, ``turn``, ``role``, ``parts``) into one row per ``conv_id`` and ``segment``.

    A conversation with more than ``segment_turns`` turns is split into segments that are built by separate tasks;
    concatenating them in order gives its full text. Each row has ``n_turns``, ``formatted``, ``loss_spans`` (``start``
    and ``length`` of each assistant turn's content), ``attachments`` (``turn``, ``kind``, ``uri``, ``start`` of the
    placeholder, expanded ``tokens``) and ``attachment_tokens``. Offsets are zero-based and measured in code points.

    Turns are ordered by ``turn`` (nulls last), then by role, their first 64 characters and a content hash. Duplicate
    rows are kept. A null role, text or parts array is treated as empty, and messages with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces no rows.
    """
    rendered = messages.select(
        "conv_id",
        "turn",
        coalesce("role", lit("")).alias("role"),
        _flatten_parts(coalesce("parts", array()), token_counter).alias("flat"),
    ).select("conv_id", "turn", "role", "flat.*")
    # Long conversations are range-partitioned on these sort keys, so the keys must be short.
    tiebreakers = {
        "opening": left("content", lit(64)),
        "digest": xxhash64("content", "attachments"),
    }
    numbered = with_row_number(
        rendered.withColumns(tiebreakers),
        ["conv_id"],
        ["turn", "role", *tiebreakers],
        "position",
    )

    header = concat(lit(TURN_START), url_encode("role"), lit("\n"))
    turns = numbered.withColumns(
        {
            "segment": floor((col("position") - 1) / segment_turns),
            "written": concat(header, "content", lit(TURN_END)),
        }
    )
    running_window = (
        Window.partitionBy("conv_id", "segment")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = (
        F.sum(length("written")).over(running_window)
        - len(TURN_END)
        - length("content")
    )
    turn = struct(
        "position",
        "turn",
        "role",
        "written",
        "start",
        length("content").alias("length"),
        "attachments",
    )
    segments = turns.withColumn("start", start).groupBy("conv_id", "segment")
    sorted_turns = segments.agg(sort_array(collect_list(turn)).alias("turns"))

    assistant_turns = F.filter("turns", lambda turn: turn["role"] == TRAINED_ROLE)
    formatted = sorted_turns.select(
        "conv_id",
        "segment",
        F.size("turns").cast("bigint").alias("n_turns"),
        array_join("turns.written", "").alias("formatted"),
        transform(assistant_turns, _loss_span).alias("loss_spans"),
        flatten(transform("turns", _position_attachments)).alias("attachments"),
    )
    return formatted.withColumn(
        "attachment_tokens", _array_sum(col("attachments.tokens"))
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array with the ``role`` and unescaped ``text`` of each turn."""

    def parse_turn(raw_turn: Column) -> Column:
        role = substring_index(raw_turn, "\n", 1)
        text = substring(
            raw_turn,
            length(role) + 2,
            length(raw_turn) - length(role) - 1 - len(TURN_END),
        )
        return struct(url_decode(role).alias("role"), unescape(text).alias("text"))

    return transform(
        F.filter(split(formatted, rf"\Q{TURN_START}\E"), lambda _, index: index > 0),
        parse_turn,
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    spans = transform(
        loss_spans,
        lambda span: unescape(substring(formatted, span["start"] + 1, span["length"])),
    )
    return array_join(spans, "")


def audit_chats(chats: DataFrame) -> DataFrame:
    """Parse formatted chats and compute checksums per conversation for comparison with the source.

    ``turns_sha256`` covers the role, a newline, the text and a newline for every turn; ``loss_chars`` and
    ``loss_sha256`` cover the text under the loss mask. Hashing is sequential, so all segments of a conversation are
    collected into one row.
    """
    turns = parse_turns(col("formatted"))
    lines = transform(
        turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    segment = _record(
        number=col("segment"),
        lines=lines,
        loss=extract_loss_text(col("formatted"), col("loss_spans")),
    )
    conversations = chats.groupBy("conv_id").agg(
        sort_array(collect_list(segment)).alias("segments"),
        F.sum(length("formatted")).alias("formatted_chars"),
    )
    all_lines = flatten("segments.lines")
    loss_text = array_join("segments.loss", "")
    return conversations.select(
        "conv_id",
        F.size(all_lines).cast("bigint").alias("n_turns"),
        sha2(array_join(all_lines, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _flatten_parts(parts: Column, token_counter: TokenCountVisitor) -> Column:
    """Return a struct of a turn's ``content`` and its ``attachments``, with offsets relative to that content."""

    def build_turn(lines: Column) -> Column:
        def to_attachment(part: Column, index: Column) -> Column:
            start = _array_sum(
                transform(F.slice(lines, 1, index), lambda line: length(line) + 1)
            )
            fields = {
                "kind": part["type"],
                "uri": part["uri"],
                "start": start,
                "tokens": token_counter.visit(part),
            }
            return when(part["type"].isin(*ATTACHMENT_KINDS), _record(**fields))

        return _record(
            content=array_join(lines, "\n"),
            attachments=array_compact(transform(parts, to_attachment)),
        )

    return let(transform(parts, PlaceholderVisitor().visit), build_turn)


def _loss_span(turn: Column) -> Column:
    return _record(start=turn["start"].cast("int"), length=turn["length"])


def _position_attachments(turn: Column) -> Column:
    def add_turn_offset(attachment: Column) -> Column:
        return attachment.withField(
            "start", turn["start"] + attachment["start"]
        ).withField("turn", turn["turn"])

    return transform(turn["attachments"], add_turn_offset)


def _record(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def _count_units(size: Column, unit_size: int) -> Column:
    return greatest(ceil(size / unit_size), lit(1))

"""Repair the turn structure of conversations with a minimum-cost edit sequence.

A valid conversation is either empty or an optional system turn followed by user/assistant turn pairs. Roles are
identified by their first letter. Edits are planned on turn metadata without the full text, using one ``TurnGrammar``
for all conversations in a task. A very long conversation is split into slices, and separate tasks reduce each slice
to a transition matrix; those matrices determine the start and end state of every slice.
"""

import hashlib
import json
from collections.abc import Iterator
from functools import cache, partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    monotonically_increasing_id,
    right,
    rtrim,
    sha2,
    struct,
    substring,
    to_json,
    translate,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from recordloom.functions.arrow_rows import iter_row_tuples
from recordloom.functions.rules import decode, first_matching_label
from recordloom.llm import turn_grammar
from recordloom.llm.turn_grammar import (
    ASSISTANT,
    EMPTY,
    END,
    OTHER_ROLE,
    SYSTEM,
    USER,
    EditCosts,
    TurnGrammar,
)
from recordloom.plans.bundles import map_buckets
from recordloom.plans.joins import lookup
from recordloom.plans.lineage import materialize
from recordloom.plans.slices import SLICE_COLUMN, SortKey, slice_skewed_keys
from recordloom.session import core_count

FAULT_TYPES = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
BUNDLE_ROWS = 200_000

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = [".", "!", "?"]
_VALID_TRANSITIONS = [(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)]
_PREFIX_CHARS = 64
_SORT_COLUMNS = ["turn", "role", "opening", "content", "row_id"]
_STEP_BITS = 40
_EDITS_SCHEMA = "conv_id bigint, step bigint, edit string, is_illegal boolean, turn bigint, role string, content binary"


class _SliceBoundary(NamedTuple):
    """Boundary conditions between a slice and its neighbours. The defaults describe an unsplit conversation."""

    start: int = EMPTY
    end: int = EMPTY
    closing: bytes = bytes([END])
    role_before: int | None = None


def repair_conversations(
    messages: DataFrame, costs: EditCosts = EditCosts()
) -> DataFrame:
    """Repair ``messages`` (``conv_id``, ``turn``, ``role``, ``text``) and return one row per edit.

    ``step`` gives the order of a conversation's edits. ``edit`` is K (keep), R (reassign role), D (delete) or I
    (insert), and has a ``cost``. ``role`` and ``text`` hold the repaired turn and are null for a deletion. ``turn``,
    ``old_role`` and ``fault`` describe the input row and are null for an insertion. ``fault`` is the first match among
    blank, duplicate (same role and text as an earlier row) and truncated (no final full stop, exclamation mark or
    question mark); blank and duplicate rows are always deleted. ``is_illegal`` flags an invalid role transition from
    the previous row. Ties on cost are broken by taking the lexicographically smallest edit sequence.

    Rows are ordered by turn (nulls first), then by role, the first 64 characters and a hash of the text. A null role
    or text is treated as empty, and rows with a null id form one conversation. A repeated row counts as a duplicate.
    Texts and conversations can be of any length, other columns are ignored, and empty input produces no edits.
    """
    rows = _with_content_key(messages)
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    tiebreakers = {
        "opening": substring("text", 1, _PREFIX_CHARS),
        "row_id": monotonically_increasing_id(),
    }
    metadata = materialize(
        rows.withColumns({"ending": last_char, **tiebreakers}).drop("text")
    )
    row_count = metadata.count()
    sliced = slice_skewed_keys(
        metadata,
        ["conv_id"],
        [SortKey(name, nulls_first=True) for name in _SORT_COLUMNS],
        row_count,
    )
    encoded = _with_symbols(sliced.rows)
    num_buckets = max(core_count(messages.sparkSession), row_count // BUNDLE_ROWS)

    boundaries = (
        _resolve_slice_boundaries(encoded.filter(sliced.is_split()), num_buckets, costs)
        if sliced.split_hashes
        else {}
    )
    plan_fn = partial(_plan_edits, routes=boundaries, costs=costs)
    schema = StructType.fromDDL(f"{_EDITS_SCHEMA}, fault string")
    edits = materialize(
        map_buckets(encoded, ["conv_id", SLICE_COLUMN], num_buckets, plan_fn, schema)
    )
    return _apply_edits(edits, rows, costs)


def summarize_repairs(
    edits: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Aggregate the output of ``repair_conversations`` into one row per conversation.

    Any additional ``conv_id`` in ``conversations`` also gets a row. Each row reports the ``gaps`` in the turn numbers,
    a count per fault type, the number of ``illegal`` role transitions and the total ``cost``. ``audit`` is the edit
    sequence, and ``repaired_sha256`` is the hash of the repaired ``role:text`` lines. Hashing is sequential, so a
    single task streams through each conversation's lines without buffering them.
    """
    line = concat("role", lit(":"), "text").cast("binary").alias("line")
    lines = (
        edits.select("conv_id", "step", "edit", line)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "step")
    )
    digests = lines.mapInArrow(
        _digest_conversations, "conv_id bigint, audit string, repaired_sha256 string"
    )
    combined = edits.select(
        "conv_id", "turn", "fault", "is_illegal", "cost"
    ).unionByName(digests, True)
    if conversations is not None:
        combined = combined.unionByName(
            conversations.select("conv_id"), allowMissingColumns=True
        )

    gaps = (
        F.max("turn").cast("decimal(20,0)") - F.min("turn") + 1 - count_distinct("turn")
    )
    return combined.groupBy("conv_id").agg(
        coalesce(gaps, lit(0)).try_cast("bigint").alias("gaps"),
        *(count_if(col("fault") == fault).alias(fault) for fault in FAULT_TYPES),
        count_if("is_illegal").alias("illegal"),
        coalesce(F.sum("cost"), lit(0)).alias("cost"),
        coalesce(F.max("audit"), lit("")).alias("audit"),
        coalesce(F.max("repaired_sha256"), sha2(lit(""), 256)).alias("repaired_sha256"),
    )


def _with_content_key(messages: DataFrame) -> DataFrame:
    """Add ``content``, a hash of the conversation id, role and text that serves as the deduplication key."""
    bigint_cols = (col(name).cast("bigint") for name in ("conv_id", "turn"))
    rows = messages.select(*bigint_cols, "role", "text").fillna("", ["role", "text"])
    return rows.withColumn(
        "content", unhex(sha2(concat(to_json(struct("conv_id", "role")), "text"), 256))
    )


def _with_symbols(metadata: DataFrame) -> DataFrame:
    first_row = F.min(struct("turn", "row_id"))["row_id"].alias("first_row")
    duplicates = (
        metadata.groupBy("content")
        .agg(first_row, count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_blank = col("ending") == ""
    is_duplicate = col("row_id") != col("first_row")
    fault = first_matching_label(
        dict(
            zip(
                FAULT_TYPES,
                [is_blank, is_duplicate, ~col("ending").isin(_SENTENCE_ENDS)],
            )
        )
    )
    speaker = coalesce(
        decode(substring("role", 1, 1), {"s": SYSTEM, "u": USER, "a": ASSISTANT}),
        lit(OTHER_ROLE),
    )
    labeled = lookup(metadata, duplicates, "content").withColumns(
        {"fault": fault, "speaker": speaker}
    )

    symbol = when(col("fault").isNull(), col("speaker"))
    symbol = symbol.when(
        col("fault") == TRUNCATED, col("speaker") + turn_grammar.TRUNCATED
    )
    symbol = symbol.otherwise(turn_grammar.UNUSABLE).cast("tinyint").alias("symbol")
    return labeled.select(
        "conv_id", SLICE_COLUMN, *_SORT_COLUMNS, "fault", "speaker", symbol
    )


def _split_into_slices(
    bundle: pa.Table,
) -> tuple[pa.Table, np.ndarray, dict[tuple, bytes]]:
    """Return a bucket's sorted rows, each slice's start offset, and the symbols keyed by conversation and slice."""
    keys = ["conv_id", SLICE_COLUMN]
    rows = bundle.sort_by(
        [(name, "ascending") for name in (*keys, *_SORT_COLUMNS)],
        null_placement="at_start",
    )
    numbered = rows.select(keys).append_column("at", pa.array(np.arange(len(rows))))
    first_rows = (
        numbered.group_by(keys, use_threads=False)
        .aggregate([("at", "min")])
        .sort_by("at_min")
    )
    starts = first_rows["at_min"].to_numpy()
    symbols = rows["symbol"].to_numpy().tobytes()
    spans = zip(
        iter_row_tuples(first_rows, keys),
        starts.tolist(),
        [*starts[1:].tolist(), len(rows)],
    )
    return rows, starts, {key: symbols[start:end] for key, start, end in spans}


def _resolve_slice_boundaries(
    split_rows: DataFrame, num_buckets: int, costs: EditCosts
) -> dict[tuple, _SliceBoundary]:
    """Find the boundary states of the slices of long conversations by multiplying their transition matrices.

    The matrices are collected to the driver; ``slice_skewed_keys`` bounds their number. Each cell's rope holds only
    its target state here, so the rope of the product lists the states between slices.
    """

    def compute_matrices(bundle: pa.Table) -> pa.Table:
        rows, starts, sequences = _split_into_slices(bundle)
        grammar = TurnGrammar(sequences.values(), costs)
        matrices = (
            [grammar.row(sequence, state) for state in turn_grammar.STATES]
            for sequence in sequences.values()
        )
        serialized = [
            json.dumps(
                [[(end, *cell[:2]) for end, cell in row.items()] for row in matrix]
            )
            for matrix in matrices
        ]
        return rows.take(np.append(starts[1:], len(rows)) - 1).append_column(
            "matrix", pa.array(serialized)
        )

    schema = StructType.fromDDL(
        f"conv_id bigint, {SLICE_COLUMN} int, speaker int, matrix string"
    )
    summaries = map_buckets(
        split_rows, ["conv_id", SLICE_COLUMN], num_buckets, compute_matrices, schema
    ).toArrow()
    summaries = iter_row_tuples(
        summaries.sort_by([("conv_id", "ascending"), (SLICE_COLUMN, "ascending")]),
        schema.names,
    )
    end_grammar = TurnGrammar([bytes([END])], costs)
    boundaries = {}
    for conv_id, group in groupby(summaries, itemgetter(0)):
        _, slice_ids, last_roles, matrices = zip(*group)
        row = {EMPTY: (0, 0, "")}
        for matrix in map(json.loads, matrices):
            row = turn_grammar.advance(
                row,
                [
                    {to: (cost, rank, str(to)) for to, cost, rank in cells}
                    for cells in matrix
                ],
            )
        row = turn_grammar.advance(
            row, [end_grammar.row(bytes([END]), state) for state in turn_grammar.STATES]
        )
        states = [
            EMPTY,
            *map(int, turn_grammar.rope_to_string(row[EMPTY][2])[: len(slice_ids) - 1]),
            EMPTY,
        ]
        for slice_id, start, end, prev_role in zip(
            slice_ids, states, states[1:], [None, *last_roles]
        ):
            boundaries[conv_id, slice_id] = _SliceBoundary(
                start,
                end,
                bytes([END]) if slice_id == slice_ids[-1] else b"",
                prev_role,
            )
    return boundaries


def _plan_edits(
    bundle: pa.Table, routes: dict[tuple, _SliceBoundary], costs: EditCosts
) -> pa.Table:
    rows, starts, sequences = _split_into_slices(bundle)
    boundaries = [routes.get(key, _SliceBoundary()) for key in sequences]
    terminated = [
        sequence + boundary.closing
        for sequence, boundary in zip(sequences.values(), boundaries)
    ]
    grammar = TurnGrammar(terminated, costs)
    get_edit_script = cache(
        lambda seq, boundary: turn_grammar.rope_to_string(
            grammar.row(seq, boundary.start)[boundary.end][2]
        )
    )
    edit_scripts = list(map(get_edit_script, terminated, boundaries))

    speakers = rows["speaker"].to_numpy()
    prev_speakers = np.roll(speakers, 1)
    prev_speakers[starts] = [
        -1 if boundary.role_before is None else boundary.role_before
        for boundary in boundaries
    ]
    is_legal = np.any(
        [
            prev_speakers < 0,
            *(
                (prev_speakers == src) & (speakers == dst)
                for src, dst in _VALID_TRANSITIONS
            ),
        ],
        axis=0,
    )

    edit_codes = np.frombuffer("".join(edit_scripts).encode(), "S1")
    lengths = np.array(list(map(len, edit_scripts)))
    is_inserted = np.isin(edit_codes, [b"I", b"i"])
    edited = rows.append_column("is_illegal", pa.array(~is_legal)).drop_columns(
        "conv_id"
    )
    edited = edited.take(pa.array(np.cumsum(~is_inserted) - 1, mask=is_inserted))
    step_offsets = (
        rows[SLICE_COLUMN].to_numpy()[starts].astype(np.int64) << _STEP_BITS
    ) - (np.cumsum(lengths) - lengths)
    return (
        edited.append_column(
            "conv_id", rows["conv_id"].take(np.repeat(starts, lengths))
        )
        .append_column(
            "step",
            pa.array(np.repeat(step_offsets, lengths) + np.arange(len(edit_codes))),
        )
        .append_column("edit", pa.array(edit_codes))
    )


def _apply_edits(edits: DataFrame, rows: DataFrame, costs: EditCosts) -> DataFrame:
    """Join the text back onto retained rows. Each has a unique ``content`` key, so the join is not skewed."""
    edit_code = col("edit")
    edit = translate(edit_code, "ri", "RI")
    is_retained = edit_code.isin("K", "R", "r")
    placeholder_key = concat_ws(":", "conv_id", "step").cast("binary")
    keyed = edits.withColumn(
        "content", when(is_retained, col("content")).otherwise(placeholder_key)
    )
    joined = keyed.join(
        rows.select("content", "text").dropDuplicates(["content"]), "content", "left"
    )

    base_cost = decode(
        edit, {"K": 0, "R": costs.rerole, "D": costs.delete, "I": costs.insert}
    )
    penalty = when(
        is_retained & (col("fault") == TRUNCATED), costs.truncated
    ).otherwise(0)
    new_roles = {"R": "user", "I": "user", "r": "assistant", "i": "assistant"}
    return joined.select(
        "conv_id",
        "step",
        edit.alias("edit"),
        (base_cost + penalty).cast("bigint").alias("cost"),
        when(edit_code == "K", col("role"))
        .otherwise(decode(edit_code, new_roles))
        .alias("role"),
        when(edit == "I", "").otherwise(col("text")).alias("text"),
        "turn",
        col("role").alias("old_role"),
        "fault",
        "is_illegal",
    )


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"conv_id": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string()}
    )
    edits = (
        row
        for batch in batches
        for row in iter_row_tuples(batch, ["conv_id", "edit", "line"])
    )
    buffer, edit_count = [], 0
    for conv_id, conversation in groupby(edits, itemgetter(0)):
        edit_script = bytearray()
        digest = hashlib.sha256()
        separator = b""
        for _, edit, line in conversation:
            edit_script += edit.encode()
            if line is not None:
                digest.update(separator + line)
                separator = b"\n"
        buffer.append((conv_id, edit_script.decode(), digest.hexdigest()))
        if (edit_count := edit_count + len(edit_script)) >= BUNDLE_ROWS:
            yield pa.record_batch(list(zip(*buffer)), schema)
            buffer, edit_count = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema)

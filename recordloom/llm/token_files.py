"""Read and write a corpus's token ids as range-coded shard files, sorted by ``doc_id`` or in input order.

Documents never span shards. Each shard has the following layout, with all integers little-endian::

    header      magic, document count, block count
    documents   per document: id (8 bytes), id validity flag (1), token count (4)
    directory   per block: size in bytes (4)
    checksum    CRC-32 of all the above
    blocks      see ``range_coder``

The index has one row per shard, with its start offset: the total token count of all preceding shards.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    format_string,
    input_file_block_start,
    input_file_name,
    lit,
    spark_partition_id,
)

from recordloom.llm import ragged, range_coder
from recordloom.llm.pieces import CHUNK_BYTES, BroadcastTokenizer, broadcast_tokenizer
from recordloom.llm.stored_files import (
    get_files_dir,
    get_index_dir,
    open_file,
    store_file,
)
from recordloom.llm.words import split_batches
from recordloom.plans.lineage import materialize
from recordloom.plans.scans import with_preceding_sum
from recordloom.plans.slices import partition_by_range
from recordloom.session import shuffle_partition_count

BLOCK_TOKENS = 2_000_000
SHARD_TOKENS = 64_000_000

_CHUNKS_PER_SHARD = 16
_MAGIC = b"RLTOKEN1"
_HEADER_FORMAT = "<8sII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_SHARD_SCHEMA = "part string, number bigint, file string, n_tokens bigint"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    block_tokens: int = BLOCK_TOKENS,
    shard_tokens: int = SHARD_TOKENS,
    keep_order: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, write the token ids to a new ``folder``, and return its index.

    Null text is treated as empty and produces only ``eos_id``. Rows with duplicate ids are all written, ordered by
    text, and null ids sort last. A shard exceeds ``shard_tokens`` only to avoid splitting a long document.
    Other columns are ignored, and empty input produces an empty index.

    With ``keep_order``, rows are written in input order instead: by source file name, if they are read directly
    from files, and then by position in the file. This avoids shuffling the text.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    files_dir = get_files_dir(spark, folder)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_bytes = min(CHUNK_BYTES, 1 + shard_tokens // _CHUNKS_PER_SHARD)
        chunks = (
            chunk
            for batch in split_batches(batches, chunk_bytes)
            for chunk in _split_by_partition(batch)
        )
        for part, part_chunks in groupby(
            chunks, lambda chunk: chunk["part"][0].as_py()
        ):
            encoded = (
                (chunk["doc_id"], *_encode_texts(chunk["text"], tokenizer, eos_id))
                for chunk in part_chunks
            )
            for shard_number, shard in enumerate(
                _fill_shards(encoded, block_tokens, shard_tokens)
            ):
                sort_key = {"part": part, "number": shard_number}
                name = store_file(files_dir, shard.finish(), ".tokens")
                yield pa.RecordBatch.from_pylist(
                    [{**sort_key, "file": name, "n_tokens": shard.token_count}]
                )

    texts = docs.select(
        col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
    )
    if not keep_order:
        partitioned = partition_by_range(
            texts, ["doc_id"], shuffle_partition_count(spark)
        )
        texts = partitioned.sortWithinPartitions(asc_nulls_last("doc_id"), "text")
    part = format_string(
        "%s %019d %010d",
        input_file_name(),
        input_file_block_start(),
        spark_partition_id(),
    )
    shards = materialize(
        texts.withColumn("part", part).mapInArrow(write_shards, _SHARD_SCHEMA)
    )
    index = with_preceding_sum(
        shards, [], ["part", "number"], "n_tokens", "start"
    ).drop("part", "number")
    index.write.parquet(get_index_dir(folder))
    return spark.read.parquet(get_index_dir(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all stored documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers).

    The read fails if a file is corrupt.
    """
    files_dir = get_files_dir(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with open_file(files_dir, shard["file"]) as file:
                yield from _read_shard(file, shard["start"])

    shards = (
        spark.read.parquet(get_index_dir(folder))
        .select("file", "start")
        .repartition(shuffle_partition_count(spark))
    )
    return shards.mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _split_by_partition(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch[start:end]
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["part"]).run_ends.to_pylist()]
        )
    )


def _encode_texts(
    texts: pa.Array, tokenizer: BroadcastTokenizer, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and the token count of each text, both including ``eos_id``."""
    pieces, piece_offsets = tokenizer.cutter.cut(texts)
    ids_by_piece = tokenizer.remembered(pieces, tokenizer.ids_of)
    offsets = ids_by_piece.offsets.to_numpy()[piece_offsets]
    return (
        np.insert(ids_by_piece.values.to_numpy(), offsets[1:], eos_id),
        np.diff(offsets) + 1,
    )


class _ShardWriter:
    """Builds a shard, encoding each block as soon as it is full so that at most one is buffered uncompressed."""

    def __init__(self, block_tokens: int):
        self._open_block = np.empty(block_tokens, np.uint32)
        self._blocks = []
        self._documents = []
        self.token_count = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and per-document token counts."""
        fields = [
            pc.fill_null(doc_ids, 0).to_numpy(),
            doc_ids.is_valid().to_numpy(zero_copy_only=False),
            token_counts,
        ]
        self._documents.append(np.rec.fromarrays(fields, dtype=_DOCUMENT_DTYPE))
        while len(token_ids):
            free_space = self._open_block[self.token_count % len(self._open_block) :]
            chunk = token_ids[: len(free_space)]
            token_ids = token_ids[len(free_space) :]
            free_space[: len(chunk)] = chunk
            self.token_count += len(chunk)
            if len(chunk) == len(free_space):
                self._blocks.append(range_coder.encode_block(self._open_block))

    def finish(self) -> bytes:
        """Flush any partial block and return the serialized shard."""
        if remainder := self.token_count % len(self._open_block):
            self._blocks.append(range_coder.encode_block(self._open_block[:remainder]))
        documents = np.concatenate(self._documents)
        directory = np.array(list(map(len, self._blocks)), "<u4")
        metadata = (
            struct.pack(_HEADER_FORMAT, _MAGIC, len(documents), len(directory))
            + documents.tobytes()
            + directory.tobytes()
        )
        return b"".join(
            [metadata, struct.pack("<I", zlib.crc32(metadata)), *self._blocks]
        )


def _fill_shards(
    encoded_chunks: Iterator[tuple], block_tokens: int, shard_tokens: int
) -> Iterator[_ShardWriter]:
    shard = _ShardWriter(block_tokens)
    for doc_ids, token_ids, token_counts in encoded_chunks:
        if shard.token_count and shard.token_count + len(token_ids) > shard_tokens:
            yield shard
            shard = _ShardWriter(block_tokens)
        shard.add(doc_ids, token_ids, token_counts)
    if shard.token_count:
        yield shard


def _read_shard(file: pa.NativeFile, start: int) -> Iterator[pa.RecordBatch]:
    """Decode a shard block by block, yielding the documents that end in each block."""
    documents, directory = _read_shard_header(file)
    doc_offsets = ragged.sizes_to_offsets(documents["n_tokens"])
    token_ids = np.empty(0, "<u4")
    docs_read = 0
    for block_bytes in directory:
        token_ids = np.append(
            token_ids, range_coder.decode_block(file.read(block_bytes))
        )
        end = (
            np.searchsorted(
                doc_offsets, doc_offsets[docs_read] + len(token_ids), side="right"
            )
            - 1
        )
        complete_docs = documents[docs_read:end]
        offsets = doc_offsets[docs_read : end + 1] - doc_offsets[docs_read]
        buffers = [
            None,
            pa.py_buffer(token_ids.itemsize * offsets),
            pa.py_buffer(token_ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    complete_docs["doc_id"].copy(), mask=~complete_docs["has_id"]
                ),
                "start": start + doc_offsets[docs_read:end],
                "n_tokens": np.diff(offsets),
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), len(complete_docs), buffers
                ).cast(pa.binary()),
            }
        )
        token_ids = token_ids[offsets[-1] :]
        docs_read = end


def _read_shard_header(file: pa.NativeFile) -> tuple[np.ndarray, np.ndarray]:
    magic, document_count, block_count = struct.unpack(
        _HEADER_FORMAT, header := file.read(_HEADER_BYTES)
    )
    tables = file.read(
        min(document_count * _DOCUMENT_DTYPE.itemsize + 4 * block_count, file.size())
    )
    if magic != _MAGIC or file.read(4) != struct.pack(
        "<I", zlib.crc32(header + tables)
    ):
        raise ValueError("the head of a token file is damaged")
    return np.frombuffer(tables, _DOCUMENT_DTYPE, document_count), np.frombuffer(
        tables[-4 * block_count :], "<u4"
    )

"""Tests for the range coder and token files. Some tests deliberately corrupt blocks and files."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from recordloom.llm.jobs import TRAINING_TOKENIZER, export_token_ids
from recordloom.llm.range_coder import MAX_BLOCK_TOKENS, decode_block, encode_block
from recordloom.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    list_stored_files,
    tokenizer_path,
    with_clashing_columns,
)
from tests.support.conditions import losing_executors
from tests.support.tables import frame, load, collect_tuples


def expected_rows(rows, eos_id):
    tokenizer = Tokenizer.from_file(tokenizer_path(TRAINING_TOKENIZER))
    offset = 0
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id], "<u4"
        )
        yield doc_id, offset, len(ids), ids.tobytes()
        offset += len(ids)


def bits_per_token(ids):
    blocks = [encode_block(half) for half in np.split(ids, 2)]
    assert np.array_equal(
        np.concatenate([decode_block(block) for block in blocks]), ids
    )
    return 8 * sum(map(len, blocks)) / len(ids)


@settings(max_examples=60)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**20), min_size=1, max_size=400),
    st.integers(1, 100),
)
def test_arbitrary_token_ids_round_trip(values, repeats):
    assert (
        decode_block(encode_block(np.array(values * repeats, np.uint32))).tolist()
        == values * repeats
    )


def test_max_size_block_of_distinct_ids_round_trips():
    ids = np.random.default_rng(0).permutation(MAX_BLOCK_TOKENS)
    assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_range_coder_learns_each_context_order():
    np_rng, size = np.random.default_rng(0), 16_384
    skewed_ids = np.where(np_rng.random(size) < 0.9, 5, np_rng.integers(64, size=size))
    first_order_ids = np.resize(np_rng.permutation(64), size)
    second_order_ids = np.resize(
        [
            token_id
            for a in range(16)
            for b in range(16, 32)
            for token_id in (a, b, 32 + a ^ b)
        ],
        size,
    )
    assert 6 < bits_per_token(np_rng.integers(64, size=size)) < 6.3
    assert bits_per_token(skewed_ids) < 1.4
    assert bits_per_token(first_order_ids) < 0.4
    assert bits_per_token(second_order_ids) < 1.5


def test_blocks_decode_independently_and_corruption_is_isolated():
    ids = np.random.default_rng(0).zipf(1.3, (5, 20_000)) % 50_000
    blocks = [encode_block(block_ids) for block_ids in ids]
    blocks[3] = blocks[3][:40] + bytes([blocks[3][40] ^ 4]) + blocks[3][41:]
    for block_index in (4, 0, 2):
        assert decode_block(blocks[block_index]).tolist() == ids[block_index].tolist()
    with pytest.raises(ValueError, match="damaged"):
        decode_block(blocks[3])


def test_edge_case_rows_are_written_in_order_across_shards(
    spark, rng, output_dir, as_if_large
):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_prose(rng, 30_000)),
        *(" ".join(generate_prose(rng, 40)) for _ in range(100)),
    ]
    rows = [
        (-(2**63), "first"),
        *enumerate(texts),
        (2**40, "a"),
        (2**40, "a"),
        (2**40, "b"),
        (None, "last"),
    ]
    docs_df = with_clashing_columns(
        frame("doc_id bigint, text string", rng.sample(rows, len(rows)))
    )
    index_df = write_token_files(
        docs_df,
        output_dir,
        tokenizer_path(TRAINING_TOKENIZER),
        70_000,
        128,
        shard_tokens=300,
    )
    assert index_df.count() == len(list_stored_files(output_dir, ".tokens")) > 30
    stored_rows = sorted(
        collect_tuples(read_token_files(spark, output_dir)), key=lambda row: row[1]
    )
    assert stored_rows == list(expected_rows(rows, 70_000))


def test_sample_export_tolerates_executor_loss(spark, sample_dir):
    rows = sorted((doc.doc_id, doc.text) for doc in load(sample_dir, "documents"))
    with losing_executors(spark, every=3):
        stored_rows = sorted(collect_tuples(export_token_ids(spark, sample_dir)))
    assert stored_rows == [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected_rows(rows, 2)
    ]


def test_read_fails_on_corrupt_document_table(spark, output_dir):
    write_token_files(
        documents(["some text"]), output_dir, tokenizer_path(TRAINING_TOKENIZER), 2
    )
    (file,) = list_stored_files(output_dir, ".tokens")
    content = bytearray(file.read_bytes())
    content[21] ^= 1
    file.write_bytes(content)
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, output_dir).collect()

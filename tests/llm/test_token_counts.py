import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from recordloom.llm.jobs import (
    COUNTING_TOKENIZER,
    TRAINING_TOKENIZER,
    count_document_tokens,
)
from recordloom.llm.pieces import TextSplitter, PieceCache, broadcast_tokenizer
from recordloom.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    tokenizer_path,
    with_clashing_columns,
)
from tests.support.tables import assert_same_rows, frame, load, collect_tuples

ATOMS = st.sampled_from([*"  \na.,7<|\u00a0\u0301", "The", "'s", "<|endoftext|>"])
TEXTS = st.lists(ATOMS | st.characters(codec="utf-8"), max_size=20).map("".join)


def assert_counts_match_tokenizer(texts, path):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    expected = [
        (i, len((t or "").encode()), len(e), len(e) > 20)
        for i, (t, e) in enumerate(zip(texts, encodings))
    ]
    assert (
        sorted(collect_tuples(count_tokens(documents(texts), path, limit=20)))
        == expected
    )


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, TRAINING_TOKENIZER])
def test_counts_match_tokenizer_for_edge_case_and_long_texts(spark, rng, name):
    assert broadcast_tokenizer(spark, tokenizer_path(name)).cutter != TextSplitter()
    long_texts = [
        " ".join(generate_prose(rng, 100_000)),
        "".join(generate_prose(rng, 3000)),
    ]
    assert_counts_match_tokenizer([*EDGE_CASE_TEXTS, *long_texts], tokenizer_path(name))


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, TRAINING_TOKENIZER])
@given(texts=st.lists(TEXTS, min_size=100, max_size=100))
def test_counts_match_tokenizer_for_arbitrary_texts(name, texts):
    assert_counts_match_tokenizer(texts, tokenizer_path(name))


def test_counts_match_tokenizer_for_sample_documents(spark, sample_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(COUNTING_TOKENIZER))
    expected = [
        (doc.doc_id, len(tokenizer.encode(doc.text)))
        for doc in load(sample_dir, "documents")
    ]
    assert_same_rows(
        collect_tuples(
            count_document_tokens(spark, sample_dir).select("doc_id", "n_tokens")
        ),
        expected,
    )


def test_counts_tokens_for_null_ids_and_duplicate_rows():
    docs_df = with_clashing_columns(
        frame("doc_id bigint, text string", [(None, "a b"), (1, "a"), (1, "a")])
    )
    counts_df = count_tokens(docs_df, tokenizer_path(COUNTING_TOKENIZER), limit=1)
    assert_same_rows(
        collect_tuples(counts_df),
        [(None, 3, 2, True), (1, 1, 1, False), (1, 1, 1, False)],
    )


def test_skips_text_splitting_when_it_would_change_tokenization(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(TRAINING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "prefixed.json"))
    assert broadcast_tokenizer(spark, path).cutter == TextSplitter()
    assert_counts_match_tokenizer(EDGE_CASE_TEXTS, path)


def test_rejects_unsupported_tokenizer_type(tmp_path):
    Tokenizer(models.WordLevel({"?": 0}, unk_token="?")).save(
        path := str(tmp_path / "words.json")
    )
    with pytest.raises(ValueError, match="byte-level BPE"):
        count_tokens(documents(["a"]), path)


def test_piece_cache_stays_correct_when_full_or_slots_collide(rng):
    cache, cache_misses = PieceCache(entries=50), []

    def encode_pieces(pieces):
        cache_misses.extend(pieces.to_pylist())
        return pa.array(
            [list(piece.encode()) for piece in pieces.to_pylist()],
            pa.list_(pa.uint32()),
        )

    for _ in range(100):
        words = ["first", *generate_prose(rng, 10)]
        assert cache.get(
            pa.array(words, pa.large_string()), encode_pieces
        ).to_pylist() == [list(w.encode()) for w in words]
    assert cache_misses.count("first") == 1

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from recordloom.llm import ragged
from recordloom.llm.words import find_words, text_chunk_slices
from tests.llm.corpus import EDGE_CASE_TEXTS, words_of

TEXTS = st.lists(
    st.none()
    | st.text(" \t\nab\0é\u00a0", max_size=60)
    | st.sampled_from(EDGE_CASE_TEXTS),
    max_size=8,
)


@settings(max_examples=200)
@given(TEXTS)
def test_word_splitting_hashing_and_joining_match_regex_reference(texts):
    words = find_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ] == expected
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )
    assert words.joined(np.ones(len(expected), bool)).to_pylist() == [
        " ".join(words_of(text)) for text in texts
    ]


def test_single_byte_difference_changes_word_hash():
    variants = {
        "a" * position + "b" + "a" * (size - position - 1)
        for size in range(1, 60)
        for position in range(size)
    }
    assert len(set(find_words(pa.array([" ".join(variants)])).hashes())) == len(
        variants
    )


def test_chunks_cover_all_rows_and_split_after_long_text():
    texts = pa.array(["ab", None, "x" * 100, "cd", "ef"])
    assert list(text_chunk_slices(texts, 50)) == [slice(0, 3), slice(3, 5)]


@settings(max_examples=200)
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)))
def test_sorted_integer_packing_round_trips(values):
    assert ragged.unpack_rising(
        ragged.pack_rising(np.array(sorted(values), np.int64))
    ).tolist() == sorted(values)

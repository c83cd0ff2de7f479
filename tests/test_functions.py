"""Tests for column expressions, checked against known values and Python's standard library."""

import hashlib
import hmac
import json
import math
import re
import sys
from decimal import Decimal
from urllib.parse import quote

import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, lit, size

from recordloom.functions import (
    arrays,
    digests,
    markdown,
    merge_patch,
    money,
    strict_json,
    text,
    urls,
)
from tests.models.releases import apply_merge_patch
from tests.models.sites import FENCED_CODE_PATTERN
from tests.support.conditions import get_physical_plan
from tests.support.tables import evaluate_expression, frame

# SHA-256 test vectors from FIPS 180.
KNOWN_DIGESTS = {
    "": "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855",
    "abc": "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad",
    "abcdbcdecdefdefgefghfghighijhijkijkljklmklmnlmnomnopnopq": (
        "248d6a61d20638b8e5c026930c3e6039a33ce45964ff2167f6ecedd419db06c1"
    ),
    "a" * 1_000_000: "cdc76e5c9914fb9281a1c7e284d73e67f1809a48a497200e046d39ccc7112cd0",
}


def batches_of(strategy):
    return st.lists(strategy, min_size=40, max_size=60)


def strings_from_fragments(*fragments):
    return st.lists(st.sampled_from(fragments), min_size=4, max_size=30).map("".join)


def json_objects():
    keys = st.sampled_from("abc")
    leaves = st.none() | st.integers(0, 3) | st.just([None])
    return st.dictionaries(
        keys,
        st.recursive(
            leaves, lambda children: st.dictionaries(keys, children), max_leaves=4
        ),
    )


def test_sha256_matches_fips_test_vectors():
    assert evaluate_expression(digests.sha256_hex, KNOWN_DIGESTS) == list(
        KNOWN_DIGESTS.values()
    )


def test_sha256_matches_hashlib_at_block_boundaries():
    messages = [bytes(range(length)) for length in (55, 56, 63, 64, 65)]
    assert evaluate_expression(digests.sha256_hex, messages, "binary") == [
        hashlib.sha256(m).hexdigest() for m in messages
    ]


def test_flipping_one_input_bit_changes_112_digest_bits():
    def avalanche_distance(message):
        flipped = digests.with_first_bit_flipped(message)
        return digests.hamming_distance(
            digests.sha256_hex(message), digests.sha256_hex(flipped)
        )

    assert evaluate_expression(avalanche_distance, ["abc"]) == [112]
    assert evaluate_expression(
        digests.with_first_bit_flipped, [b"\0\0", b"\1", b"\xff"], "binary"
    ) == [b"\1\0", b"\0", b"\xfe"]


def test_hamming_distance_rejects_digests_of_unequal_length():
    df = frame("a string, b string", [("0" * 64, "0" * 62)])
    with pytest.raises(SparkRuntimeException, match="must have 256 bits"):
        df.select(digests.hamming_distance(df.a, df.b)).collect()


# Dummy test keys; the second is longer than the SHA-256 block size.
@pytest.mark.parametrize(("key", "bits"), [(b"key", 256), (b"k" * 65, 128)])
def test_hmac_matches_standard_library(key, bits):
    expected_tags = [
        hmac.digest(key, message, "sha256")[: bits // 8].hex()
        for message in (b"", b"abc")
    ]
    assert evaluate_expression(
        lambda message: digests.hmac_hex(message, key, bits), ["", "abc", None]
    ) == [*expected_tags, None]


def test_hmac_key_does_not_leak_into_physical_plan():
    key = b"made-up-for-this-test"
    df = frame("message string, tag binary", [("abc", b"")])
    plan = get_physical_plan(
        df.select(
            digests.hmac_hex(df.message, key),
            digests.has_valid_tag(df.message, df.tag, key),
        )
    )
    assert key.decode() not in plan and key.hex() not in plan.lower()


@pytest.mark.parametrize(
    ("key", "bits"), [(b"", 256), (b"key", 8), (b"key", 100), (b"key", 264)]
)
def test_hmac_rejects_unsafe_parameters(key, bits):
    with pytest.raises(ValueError):
        digests.hmac_hex(lit("abc"), key, bits)


def test_record_digest_distinguishes_field_boundaries_and_nulls():
    fields = [["ab", "c"], ["a", "bc"], ["abc", ""], ["abc", None], ["abc", "-"]]
    assert (
        len(
            set(
                evaluate_expression(
                    lambda pair: digests.record_digest([pair[0], pair[1]]),
                    fields,
                    "array<string>",
                )
            )
        )
        == 5
    )


def test_money_rounds_ties_to_even():
    amounts = [Decimal(amount) for amount in ("2.345", "2.355", "2.3451", "0.005")]
    rounded = evaluate_expression(money.round_half_even, amounts, "decimal(18,4)")
    assert list(map(str, rounded)) == ["2.34", "2.36", "2.35", "0.00"]


def test_currency_code_requires_three_ascii_letters():
    assert evaluate_expression(
        money.currency_code, [" cny ", "CN", "C1Y", "\xdfa", "CNY\nx"]
    ) == ["CNY", None, None, None, None]


def test_whitespace_constant_matches_unicode_property():
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assert text.UNICODE_WHITE_SPACE == "".join(
        regex.findall(r"\p{White_Space}", all_chars)
    )


def test_ascii_lower_only_lowercases_ascii_letters():
    assert evaluate_expression(
        text.ascii_lower, ["ID-9", "O\u212a", "\xc9A", None]
    ) == ["id-9", "o\u212a", "\xc9a", None]


def test_simple_upper_preserves_length():
    assert evaluate_expression(
        text.simple_upper, ["stra\xdfe", "\u1fb3\ufb01", "\u0131i"]
    ) == ["STRA\xdfE", "\u1fbc\ufb01", "II"]


@given(batches_of(st.text()))
def test_percent_encoding_matches_browser_encoding_and_round_trips(paths):
    assert evaluate_expression(urls.percent_encode_path, paths) == [
        quote(path, safe="/!*'()") for path in paths
    ]
    assert (
        evaluate_expression(
            lambda path: urls.percent_decode(urls.percent_encode_path(path)), paths
        )
        == paths
    )


@given(batches_of(st.lists(st.none() | st.integers(0, 9))))
def test_fill_forward_uses_last_non_null_value(lists):
    def reference_fill_forward(values):
        return [
            next((v for v in reversed(values[: end + 1]) if v is not None), None)
            for end in range(len(values))
        ]

    assert evaluate_expression(arrays.fill_forward, lists, "array<int>") == list(
        map(reference_fill_forward, lists)
    )


@given(
    batches_of(
        strings_from_fragments(
            "\n",
            "\n```",
            "\n```\n",
            "\n~~~",
            "`",
            " ",
            "x",
            "$",
            "\r",
            "\x1a",
            "\x1a<```>",
            "e",
            "n",
        )
    )
)
def test_fenced_blocks_match_reference_regex_and_masking_round_trips(pages):
    expected_blocks = [
        [match[0] for match in re.finditer(FENCED_CODE_PATTERN, page)] for page in pages
    ]
    assert evaluate_expression(markdown.fenced_blocks, pages) == expected_blocks
    assert (
        evaluate_expression(
            lambda page: markdown.unmask(markdown.mask_code(page)), pages
        )
        == pages
    )


def test_long_page_of_unclosed_fences_is_parsed_in_one_pass():
    assert evaluate_expression(
        markdown.fenced_blocks, [("```py\r\n" + "x" * 50 + "\r\n```\r\n") * 50_000]
    ) == [[]]


@given(
    batches_of(
        st.lists(
            st.sampled_from([*'{}[],: "', '"a"', '"a":', "1", "null"]), max_size=6
        ).map("".join)
    )
)
def test_parse_succeeds_iff_text_is_single_json_value(candidates):
    def is_json(candidate):
        try:
            json.loads(candidate)
        except ValueError:
            return False
        return True

    is_parsed = evaluate_expression(
        lambda candidate: strict_json.parse_numbered(candidate).isNotNull(), candidates
    )
    assert is_parsed == list(map(is_json, candidates))


def test_parse_strict_rejects_text_that_escapes_wrapper_array():
    invalid_texts = [
        "",
        "1,2",
        "1]",
        '1,"x"]',
        '1,"x"] trailing',
        "[1",
        '"open',
        '{"a":1} {}',
        '{"a":1,"a":1}',
    ]
    assert not any(
        evaluate_expression(
            lambda candidate: strict_json.parse_strict(candidate).isNotNull(),
            invalid_texts,
        )
    )


@pytest.mark.parametrize("key", ["plain", "a.b", "a[0]", "'\"", ""])
def test_get_member_matches_exact_key(key):
    def extract_number(document):
        return strict_json.as_number(
            strict_json.get_member(strict_json.parse_strict(document), "outer", key)
        )

    documents = [
        {"outer": {key: 1}},
        {"outer": {f"{key} ": 1, "PLAIN": 1, "a": {"b": 1}}},
        {"outer": [1]},
        None,
    ]
    assert evaluate_expression(extract_number, map(json.dumps, documents)) == [
        1,
        None,
        None,
        None,
    ]


def test_json_values_are_never_coerced():
    def match_types(document):
        value = strict_json.parse_strict(document)
        accessors = (
            strict_json.as_string,
            strict_json.as_number,
            strict_json.as_boolean,
            strict_json.as_array,
        )
        return array(*(accessor(value).isNotNull() for accessor in accessors))

    type_matches = evaluate_expression(
        match_types, ['"1"', "1", "true", "[1]", '"[1]"', "null"]
    )
    assert [row.count(True) for row in type_matches] == [1, 1, 1, 1, 1, 0]


@given(
    st.lists(st.lists(json_objects(), min_size=2, max_size=5), min_size=15, max_size=20)
)
def test_squashed_patches_match_sequential_merge(patch_lists):
    def reference_merge(patches):
        document = {}
        for patch in patches:
            apply_merge_patch(document, patch)
        return document

    def squash_and_merge(layers):
        squashed = merge_patch.squashed_patches(F.slice(layers, 2, 9))
        return merge_patch.merged_document(concat(F.slice(layers, 1, 1), squashed))

    serialized = [list(map(json.dumps, patches)) for patches in patch_lists]
    for merge in (merge_patch.merged_document, squash_and_merge):
        assert list(
            map(json.loads, evaluate_expression(merge, serialized, "array<string>"))
        ) == list(map(reference_merge, patch_lists))


def test_equivalent_settings_serialize_identically():
    patch_lists = [
        ['{"b": 4.0, "a": "\\u00e9"}'],
        ['{"a": "\xe9", "c": 1}', None, '{"c": null, "b": 0.4e1}'],
    ]
    assert (
        len(
            set(
                evaluate_expression(
                    merge_patch.merged_document, patch_lists, "array<string>"
                )
            )
        )
        == 1
    )


def test_merge_handles_deep_nesting_and_huge_numbers():
    deep_doc, deep_patch = (
        '{"a":' * 60_000 + leaf + "}" * 60_000 for leaf in ("1", "[[2]]")
    )
    huge_numbers = '{"a":1e999,"b":-' + "9" * 2000 + "}"
    patch_lists = [[deep_doc, deep_patch], [deep_doc[:-1]], [huge_numbers]]
    merged = evaluate_expression(
        merge_patch.merged_document, patch_lists, "array<string>"
    )
    assert merged[:2] == [deep_patch, None]
    assert json.loads(merged[2], parse_int=float) == {"a": math.inf, "b": -math.inf}
    assert evaluate_expression(
        lambda layers: size(merge_patch.merged_leaves(layers)),
        patch_lists,
        "array<string>",
    ) == [1, None, 2]

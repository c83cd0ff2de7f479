"""SHA-256 digests and HMAC tags."""

import hmac
import operator
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    octet_length,
    raise_error,
    right,
    sha2,
    substr,
    substring,
    unhex,
    when,
)
from pyspark.sql.types import BooleanType, StringType

from recordloom.functions.arrow_rows import to_python_list

ALGORITHM = "sha256"
DIGEST_BITS = 256

# Dummy key used to sign the sample tables. It provides no security; production jobs must pass their own.
SAMPLE_KEY = b"made-up-test-key"


def sha256_hex(content: Column) -> Column:
    """Return the SHA-256 digest of binary data or a UTF-8 string as 64 lowercase hex digits."""
    return sha2(content, DIGEST_BITS)


def parse_digest(text: Column) -> Column:
    """Parse 64 hex digits, optionally prefixed with ``sha256:``, into 32 bytes. Invalid input returns null."""
    return when(
        text.rlike(rf"\A({ALGORITHM}:)?[0-9A-Fa-f]{{64}}\z"),
        unhex(right(text, lit(64))),
    )


def content_address(content: Column, domain: str) -> Column:
    """Return a content hash prefixed with the algorithm name, using ``domain`` for domain separation."""
    if "\0" in domain:
        raise ValueError("a domain tag ends at a zero byte, so it cannot contain one")
    return concat(
        lit(f"{ALGORITHM}:"),
        sha256_hex(concat(lit(f"{domain}\0".encode()), content.cast("binary"))),
    )


def record_digest(fields: Sequence[Column]) -> Column:
    """Hash a record's string fields, prefixing each with its byte length to keep the encoding unambiguous."""
    encoded_fields = (
        concat(octet_length(field).cast("string"), lit(":"), field) for field in fields
    )
    return sha256_hex(concat(*(coalesce(field, lit("-")) for field in encoded_fields)))


def leading_64_bits(digest_hex: Column) -> Column:
    """Return the first 64 bits of a digest, interpreted as a signed bigint."""
    return conv(substring(digest_hex, 1, 16), 16, -10).cast("bigint")


def hamming_distance(
    left_hex: Column, right_hex: Column, bits: int = DIGEST_BITS
) -> Column:
    """Count the bits that differ between two digests. The query fails if either is not ``bits`` long."""
    word_indices = range(-(-bits // 32))
    distance = reduce(
        operator.add,
        (
            bit_count(
                _extract_word32(left_hex, i).bitwiseXOR(_extract_word32(right_hex, i))
            )
            for i in word_indices
        ),
    )
    has_invalid_length = (length(left_hex) != bits // 4) | (
        length(right_hex) != bits // 4
    )
    return when(
        has_invalid_length, raise_error(f"both digests must have {bits} bits")
    ).otherwise(distance)


def _extract_word32(digest_hex: Column, position: int) -> Column:
    return conv(substring(digest_hex, 8 * position + 1, 8), 16, 10).cast("bigint")


def with_first_bit_flipped(content: Column) -> Column:
    """Flip the least significant bit of the first byte."""
    raw_bytes = content.cast("binary")
    first_byte = conv(F.hex(substring(raw_bytes, 1, 1)), 16, 10).cast("int")
    return concat(unhex(F.hex(first_byte.bitwiseXOR(1))), substr(raw_bytes, lit(2)))


def build_signing_payload(*fields: Column) -> Column:
    """Build the bytes to sign by joining the fields as strings with newlines, treating nulls as empty."""
    return concat_ws(
        "\n", *(coalesce(field.cast("string"), lit("")) for field in fields)
    ).cast("binary")


def hmac_hex(message: Column, key: bytes, bits: int = DIGEST_BITS) -> Column:
    """Return a message's HMAC-SHA-256, truncated to the first ``bits`` bits, as lowercase hex.

    This deliberately uses a Python UDF: a built-in expression would expose the key in query plans and event logs.
    """
    tag_size = _validated_tag_size(key, bits)

    @arrow_udf(StringType())
    def compute_tags(messages: pa.Array) -> pa.Array:
        tags = (
            None if text is None else hmac.digest(key, text, ALGORITHM)
            for text in to_python_list(messages)
        )
        return pa.array(
            [full_tag and full_tag[:tag_size].hex() for full_tag in tags], pa.string()
        )

    return compute_tags(message.cast("binary"))


def has_valid_tag(
    message: Column, tag: Column, key: bytes, bits: int = DIGEST_BITS
) -> Column:
    """Check that ``tag`` exactly matches the message's HMAC, using a constant-time comparison in a Python UDF."""
    tag_size = _validated_tag_size(key, bits)

    @arrow_udf(BooleanType())
    def verify_tags(messages: pa.Array, tags: pa.Array) -> pa.Array:
        results = [
            text is not None
            and hmac.compare_digest(
                hmac.digest(key, text, ALGORITHM)[:tag_size], provided_tag or b""
            )
            for text, provided_tag in zip(
                to_python_list(messages), to_python_list(tags)
            )
        ]
        return pa.array(results, pa.bool_())

    return verify_tags(message.cast("binary"), tag)


def _validated_tag_size(key: bytes, bits: int) -> int:
    if not key:
        raise ValueError("an HMAC key cannot be empty")
    if bits % 8 or not 32 <= bits <= DIGEST_BITS:
        raise ValueError(
            f"a tag has 32 to {DIGEST_BITS} bits in whole bytes, not {bits}"
        )
    return bits // 8

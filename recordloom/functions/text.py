"""Locale-independent string expressions."""

import string
import sys
import unicodedata
from collections.abc import Callable
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    split,
    substr,
    transform,
    translate,
    when,
    zip_with,
)
from pyspark.sql.types import StringType

from recordloom.functions.arrow_rows import to_python_list

# The characters with the Unicode property White_Space.
UNICODE_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
ASCII_WHITE_SPACE = "\t\n\v\f\r "
BYTE_ORDER_MARK = "\ufeff"


def trim(text: Column, characters: str = UNICODE_WHITE_SPACE) -> Column:
    """Strip ``characters`` from both ends. Spark's built-in ``trim`` only strips spaces."""
    return btrim(text, lit(characters))


def is_blank(text: Column) -> Column:
    """Return true for null, empty or whitespace-only strings."""
    return text.isNull() | (trim(text) == "")


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def replace(text: Column, *replacements: tuple[str, str]) -> Column:
    """Apply literal string replacements in order."""
    for old, new in replacements:
        text = F.replace(text, lit(old), lit(new))
    return text


def is_ascii(text: Column) -> Column:
    """Return true for pure ASCII strings, for which Spark's case conversion is fast and locale-independent."""
    return octet_length(text) == length(text)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so that the Kelvin sign does not become a k."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii(text), lower(text)).otherwise(translated)


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def simple_upper(text: Column) -> Column:
    """Uppercase using Unicode simple (one-to-one) case mapping, which preserves length and leaves sharp s unchanged."""
    return translate(text, *_build_simple_upper_mapping())


@cache
def _build_simple_upper_mapping() -> tuple[str, str]:
    """Build the ``translate`` mapping. A multi-character uppercase falls back to title case if that is one character."""
    mapping = {}
    for char in map(chr, range(sys.maxunicode + 1)):
        if (upper := char.upper()) != char:
            mapped = upper if len(upper) == 1 else char.title()
            if len(mapped) == 1:
                mapping[char] = mapped
    return "".join(mapping), "".join(mapping.values())


def parse_int32(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 32-bit integer. Return null if malformed or out of range."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def replace_matches(
    text: Column, pattern: str, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each match with ``replacement(match, zero-based index)``. The pattern must not match an empty string."""
    matches = regexp_extract_all(text, lit(pattern), 0)
    return interleave(split(text, pattern), transform(matches, replacement))


def interleave(segments: Column, separators: Column) -> Column:
    """Concatenate n + 1 string segments with n separators between them."""
    return array_join(
        zip_with(
            segments,
            separators,
            lambda segment, separator: concat_ws("", segment, separator),
        ),
        "",
    )


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a single leading byte order mark."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def canonicalize_text(text: Column) -> Column:
    """Strip the byte order mark, convert line endings to LF and normalize to Unicode NFC.

    Spark has no normalization function, so non-ASCII strings are normalized in a Python UDF.
    """
    cleaned = replace(strip_byte_order_mark(text), ("\r\n", "\n"), ("\r", "\n"))
    return coalesce(_normalize_nfc(when(~is_ascii(text), cleaned)), cleaned)


@arrow_udf(StringType())
def _normalize_nfc(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and unicodedata.normalize("NFC", text) for text in to_python_list(texts)],
        pa.string(),
    )

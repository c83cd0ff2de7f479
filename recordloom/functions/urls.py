"""URL path expressions. Spark's ``url_encode`` and ``url_decode`` use HTML form encoding, which has different rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring_index,
    try_url_decode,
    url_encode,
    when,
)

from recordloom.functions.text import replace

# Characters that form encoding escapes but that stay unescaped in a path.
_PATH_SAFE_CHARS = "/!~'()"
_REPLACEMENT_CHARACTER = "\ufffd"


def percent_encode_path(path: Column) -> Column:
    """Percent-encode everything except ASCII letters, digits and ``/-_.!~*'()``, using UTF-8 and uppercase hex."""
    safe_char_replacements = (
        (f"%{ord(character):02X}", character) for character in _PATH_SAFE_CHARS
    )
    return replace(url_encode(path), ("+", "%20"), *safe_char_replacements)


def percent_decode(text: Column) -> Column:
    """Decode percent escapes as UTF-8, preserving ``+``. Return null for a malformed escape or invalid UTF-8."""
    has_malformed_escape = text.rlike("%(?![0-9A-Fa-f]{2})")
    # Spark decodes invalid bytes to U+FFFD, so mask legitimate occurrences before checking for that character.
    masked_decoded = try_url_decode(
        regexp_replace(text, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "x")
    )
    is_decodable = ~has_malformed_escape & ~masked_decoded.contains(
        _REPLACEMENT_CHARACTER
    )
    return when(~text.contains("%"), text).when(
        is_decodable, try_url_decode(replace(text, ("+", "%2B")))
    )


def resolve_path(page_path: Column, link_path: Column) -> Column:
    """Resolve a link against its page's directory and return a root-relative path without a leading slash.

    A link with a leading slash is absolute. Empty, ``.`` and ``..`` segments are normalized, never going above the root.
    """

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        child = concat(acc, array(segment))
        return (
            when(segment == "..", parent)
            .when(segment.isin("", "."), acc)
            .otherwise(child)
        )

    base_dir = when(link_path.startswith("/"), "").otherwise(
        regexp_extract(page_path, r"(?s)\A.*/", 0)
    )
    segments = split(concat(base_dir, link_path), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )


def url_path(url: Column) -> Column:
    """Return a request URL without its query string."""
    return substring_index(url, "?", 1)


def query_parameter(url: Column, name: str) -> Column:
    """Return the undecoded value of the first query parameter called ``name``, or an empty string if it is missing."""
    query = regexp_extract(url, r"(?s)\?(.*)", 1)
    return regexp_extract(query, rf"(?:\A|&)\Q{name}\E=([^&]*)", 1)

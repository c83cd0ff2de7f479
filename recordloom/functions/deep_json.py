"""Parsing and serialization of arbitrarily nested JSON on executors.

Python's C codec recurses on the native stack and fails on deeply nested input, so a pure-Python fallback is used
there. Python call frames live on the heap, so only memory limits the depth once the recursion limit is lifted.

Numbers keep their exact decimal values and are normalized to one representation: 4.0 and 40e-1 are parsed as 4.
"""

import json
import json.scanner
import re
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

_fast_json_encode = json.JSONEncoder(
    sort_keys=True, separators=(",", ":"), check_circular=False
).encode
_NUMBER_PATTERN = re.compile(r"(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([-+]?[0-9]+))?")
_MAX_INTEGER_DIGITS = 1000
_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


@dataclass(frozen=True)
class BigNumber:
    """A number stored as text: a non-integer that does not round-trip as a float, or an integer too long to expand."""

    text: str


@contextmanager
def any_depth() -> Iterator[None]:
    """Temporarily lift Python's recursion limit and its digit limit for integer string conversion."""
    recursion_limit = sys.getrecursionlimit()
    digit_limit = sys.get_int_max_str_digits()
    sys.setrecursionlimit(2**31 - 1)
    sys.set_int_max_str_digits(0)
    try:
        yield
    finally:
        sys.setrecursionlimit(recursion_limit)
        sys.set_int_max_str_digits(digit_limit)


def make_json_parser(
    object_pairs_hook: Callable[[list[tuple[str, object]]], object],
) -> Callable[[str], object]:
    """Return a parser that accepts exactly one RFC 8259 value or raises ``ValueError``. Use it inside ``any_depth``."""
    hooks = {
        "parse_int": _parse_integer,
        "parse_float": _number,
        "parse_constant": _reject_constant,
    }
    c_decoder, py_decoder = (
        json.JSONDecoder(object_pairs_hook=object_pairs_hook, **hooks) for _ in range(2)
    )
    py_decoder.scan_once = json.scanner.py_make_scanner(py_decoder)

    def parse(text: str) -> object:
        try:
            return c_decoder.decode(text)
        except RecursionError:
            return py_decoder.decode(text)

    return parse


def to_canonical_json(value: object) -> str:
    """Serialize to compact JSON with sorted keys, so equal values give equal strings. Call inside ``any_depth``."""
    try:
        return _fast_json_encode(value)
    except (RecursionError, TypeError):
        return _encode_json(value)


def unique_members(pairs: list[tuple[str, object]]) -> dict:
    """Build a dict from key-value pairs, rejecting duplicate keys. Used as a hook for ``make_json_parser``."""
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("an object repeats a key")
    return members


def json_type_name(value: object) -> str:
    """Return the JSON type of a value: object, array, string, boolean, null or number."""
    return _TYPE_NAMES.get(type(value), "number")


def utf8(text: str) -> bytes:
    """Encode as UTF-8, replacing unpaired surrogates (which JSON allows) with a question mark, as Spark does."""
    return text.encode(errors="replace")


def _encode_json(value: object) -> str:
    if isinstance(value, BigNumber):
        return value.text
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                [
                    f"{_fast_json_encode(key)}:{_encode_json(value[key])}"
                    for key in sorted(value)
                ]
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join([_encode_json(item) for item in value]) + "]"
    return _fast_json_encode(value)


def _parse_integer(text: str) -> int | BigNumber:
    return (
        int(text)
        if len(text) <= _MAX_INTEGER_DIGITS and text.isascii()
        else _number(text)
    )


def _number(text: str) -> int | float | BigNumber:
    sign, digits, exponent = parts = _split_decimal(text) or _reject_constant(text)
    if exponent >= 0 and len(digits) + exponent <= _MAX_INTEGER_DIGITS:
        return int(sign + digits) * 10**exponent
    if exponent < 0 and _split_decimal(repr(float(text))) == parts:
        return float(text)
    if 0 < -exponent < len(digits):
        return BigNumber(f"{sign}{digits[:exponent]}.{digits[exponent:]}")
    return BigNumber(f"{sign}{digits}e{exponent}" if exponent else sign + digits)


def _split_decimal(text: str) -> tuple[str, str, int] | None:
    """Split a number into its sign, digits (without leading or trailing zeros) and base-10 exponent."""
    if match := _NUMBER_PATTERN.fullmatch(text):
        sign, integer_part, fraction, exponent = match.groups("")
        digits = (integer_part + fraction).rstrip("0")
        return (
            (
                sign,
                digits.lstrip("0"),
                int(exponent or 0) + len(integer_part) - len(digits),
            )
            if digits
            else ("", "0", 0)
        )
    return None


def _reject_constant(text: str) -> None:
    raise ValueError(f"{text} is not JSON")

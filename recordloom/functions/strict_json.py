"""Strict JSON parsing built on Spark's variant type.

``from_json`` is lenient: it accepts single quotes and trailing text, keeps the last value of a duplicate key and
coerces types. These expressions accept exactly one RFC 8259 value and never coerce.

Spark's parser rejects valid JSON that is deeply nested or has a very long key, string or number. The few long inputs
it rejects are therefore re-parsed and encoded as variants in Python. They are validated in full, but truncated to
the ``MAX_DEPTH`` levels that ``get_member`` can access, because Spark's variant functions are recursive.
"""

import struct
import uuid
from collections.abc import Callable
from functools import reduce
from itertools import accumulate, count
from operator import and_

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    coalesce,
    concat,
    forall,
    is_variant_null,
    lit,
    lpad,
    map_keys,
    octet_length,
    schema_of_variant,
    size,
    substr,
    substring,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    NumericType,
    StructType,
    VariantType,
)

from recordloom.functions.deep_json import (
    any_depth,
    make_json_parser,
    to_canonical_json,
    unique_members,
    utf8,
)
from recordloom.functions.rules import decode, let
from recordloom.functions.text import replace_matches

MAX_DEPTH = 100

_STRING_TOKEN = r'(?s)"(?:[^"\\]++|\\.)*+"?'
_SERIAL_DIGITS = 10
_END_SENTINEL = uuid.uuid4().hex
# Shorter inputs cannot reach the lowest limits of Spark's parser: 1,000 nesting levels or digits.
_SAFE_TEXT_BYTES = 900
_DATE = r"[+-]?[0-9]{4,}-[0-9]{2}-[0-9]{2}"
_TIME = r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
# ISO 8601 patterns for the types that JSON can only represent as strings.
_TEMPORAL_PATTERNS = {
    "date": _DATE,
    "timestamp_ntz": _DATE + _TIME,
    "timestamp": _DATE + _TIME + "(Z|[+-][0-9]{2}:[0-9]{2})",
}
# Header bytes for each value type and for the key dictionary in Parquet's variant encoding, with 4-byte sizes.
_NULL, _TRUE, _FALSE, _LONG, _DOUBLE, _STRING, _ARRAY, _OBJECT, _KEYS = (
    b"\x00\x04\x08\x18\x1c\x40\x1f\x7e\xc1"
)


def parse_strict(text: Column) -> Column:
    """Parse text into a variant, or return null unless it is exactly one JSON value with no duplicate keys."""
    return _with_python_fallback(parse_within_limits(text), text, is_numbered=False)


def parse_object(text: Column) -> Column:
    """Parse like ``parse_strict``, but return null if the value is not a JSON object."""
    return when(text.rlike(r"\A\s*\{"), parse_strict(text))


def parse_numbered(text: Column) -> Column:
    """Parse like ``parse_strict``, but allow duplicate keys.

    Every string, whether key or value, is prefixed with its serial number in the document. This makes keys unique
    and preserves member order. Use ``strip_serial_prefix`` to recover the original strings.
    """

    def add_serial_prefix(token: Column, position: Column) -> Column:
        return concat(
            lit('"'),
            lpad(position.cast("string"), _SERIAL_DIGITS, "0"),
            substr(token, lit(2)),
        )

    parsed = let(
        replace_matches(text, _STRING_TOKEN, add_serial_prefix), parse_within_limits
    )
    return _with_python_fallback(parsed, text, is_numbered=True)


def strip_serial_prefix(text: Column) -> Column:
    """Remove the serial prefix that ``parse_numbered`` added to a key or string value."""
    return substr(text, lit(_SERIAL_DIGITS + 1))


def json_type(value: Column) -> Column:
    """Return the JSON type (object, array, string, boolean, null or number), or SQL null for a missing value."""
    type_names = {
        "OBJE": "object",
        "ARRA": "array",
        "STRI": "string",
        "BOOL": "boolean",
        "VOID": "null",
    }
    type_names |= dict.fromkeys(("BIGI", "DECI", "DOUB"), "number")
    return decode(substring(schema_of_variant(value), 1, 4), type_names)


def members(value: Column) -> Column:
    """Return the members of a JSON object as a map, or null for any other type."""
    return value.try_cast("map<string,variant>")


def get_member(value: Column, *path: str) -> Column:
    """Return the nested value at a path of literal keys, or null if it is missing."""
    if len(path) > MAX_DEPTH:
        raise ValueError(f"a path has at most {MAX_DEPTH} keys, not {len(path)}")
    if all(key.isidentifier() for key in path):
        return try_variant_get(value, ".".join(["$", *path]), "variant")
    # Spark's path syntax cannot express every key. A map lookup supports any key, but copies all members.
    for key in path:
        value = try_element_at(members(value), lit(key))
    return value


def as_string(value: Column) -> Column:
    """Return a JSON string unescaped, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_boolean(value: Column) -> Column:
    """Return a JSON boolean, or null for any other type."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    return when(json_type(value) == "number", value.try_cast("double"))


def as_array(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return value.try_cast("array<variant>")


def cast_variant(
    value: Column, data_type: DataType, allow_extra_fields: bool = True
) -> tuple[Column, Column]:
    """Return the value cast to ``data_type``, with nulls for type mismatches, and whether it fully matches the type."""
    if isinstance(data_type, StructType):
        keys = map_keys(members(value))
        fields = [
            cast_variant(
                get_member(value, field.name), field.dataType, allow_extra_fields
            )
            for field in data_type
        ]
        record = F.struct(
            *(field.alias(name) for name, (field, _) in zip(data_type.names, fields))
        )
        has_valid_keys = (
            lit(True)
            if allow_extra_fields
            else size(array_except(keys, lit(data_type.names))) == 0
        )
        typed = when(keys.isNotNull(), record)
        is_valid = reduce(and_, (matches for _, matches in fields), has_valid_keys)
    elif isinstance(data_type, ArrayType):
        items = as_array(value)
        typed = transform(
            items,
            lambda item: cast_variant(item, data_type.elementType, allow_extra_fields)[
                0
            ],
        )
        is_valid = forall(
            items,
            lambda item: cast_variant(item, data_type.elementType, allow_extra_fields)[
                1
            ],
        )
    else:
        typed = _cast_scalar(value, data_type)
        is_valid = lit(True)
    return typed, value.isNull() | is_variant_null(value) | (
        typed.isNotNull() & is_valid
    )


def parse_within_limits(text: Column) -> Column:
    """Parse like ``parse_strict`` without the Python fallback, so valid JSON beyond Spark's parser limits is null.

    Spark's parser stops after the first value and ignores trailing text. To detect this, the input is wrapped in an
    array that ends with a random sentinel, which is the second element only if the input is a single value.
    """

    def unwrap_single_value(wrapped: Column) -> Column:
        has_sentinel = try_variant_get(wrapped, "$[1]", "string") == _END_SENTINEL
        return when(has_sentinel, try_variant_get(wrapped, "$[0]", "variant"))

    return let(
        try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]'))),
        unwrap_single_value,
    )


def _cast_scalar(value: Column, data_type: DataType) -> Column:
    text = as_string(value)
    type_name = data_type.typeName()
    if type_name == "string":
        return text
    if type_name in _TEMPORAL_PATTERNS:
        return when(
            text.rlike(rf"\A{_TEMPORAL_PATTERNS[type_name]}\z"),
            text.try_cast(data_type),
        )
    if isinstance(data_type, IntegralType):
        return when(schema_of_variant(value) == "BIGINT", value.try_cast(data_type))
    if isinstance(data_type, NumericType):
        number = value.try_cast(data_type)
        return when(number.cast("double") == as_number(value), number)
    if type_name == "boolean":
        return as_boolean(value)
    raise ValueError(f"JSON records cannot hold a {data_type.simpleString()}")


def _with_python_fallback(parsed: Column, text: Column, is_numbered: bool) -> Column:
    fallback_text = when(
        (octet_length(text) > _SAFE_TEXT_BYTES) & parsed.isNull(), text
    )
    # Mark the UDF nondeterministic, or the optimizer inlines it, with all its inputs, wherever its result is used.
    return coalesce(
        _restated.asNondeterministic()(fallback_text, lit(is_numbered)), parsed
    )


@arrow_udf(VariantType())
def _restated(texts: pa.Array, are_numbered: pa.Array) -> pa.Array:
    variant_type = to_arrow_type(VariantType())
    values = pa.repeat(b"", len(texts))
    metadata = pa.nulls(len(texts), pa.binary())
    if texts.null_count < len(texts):
        with any_depth():
            variants = [
                _json_to_variant(text, are_numbered[0].as_py())
                for text in texts.to_pylist()
            ]
        values, metadata = (pa.array(column, pa.binary()) for column in zip(*variants))
    return pa.StructArray.from_arrays(
        [values, metadata.fill_null(b"")], type=variant_type, mask=metadata.is_null()
    )


def _json_to_variant(text: str | None, is_numbered: bool) -> tuple[bytes, bytes | None]:
    """Encode JSON as a variant's value and metadata (key dictionary). Metadata is None for null or invalid input."""
    if text is None:
        return b"", None
    try:
        value = make_json_parser(
            tuple if is_numbered else lambda pairs: tuple(unique_members(pairs).items())
        )(text)
    except ValueError:
        return b"", None
    serials, key_ids = count(), {}
    encoded = _encode_variant_value(
        value,
        MAX_DEPTH,
        key_ids,
        lambda: f"{next(serials):0{_SERIAL_DIGITS}}" if is_numbered else "",
    )
    return encoded, _encode_container(_KEYS, [], list(map(utf8, key_ids)))


def _encode_variant_value(
    value: object,
    max_depth: int,
    key_ids: dict[str, int],
    next_prefix: Callable[[], str],
) -> bytes:
    """Encode a value, with objects given as tuples of pairs. Keys are sorted in UTF-16 order for Spark's binary search."""
    if isinstance(value, tuple):
        fields = [
            (
                next_prefix() + key,
                _encode_variant_value(item, max_depth - 1, key_ids, next_prefix),
            )
            for key, item in value
            if max_depth
        ]
        fields.sort(key=lambda field: utf8(field[0]).decode().encode("utf-16-be"))
        return _encode_container(
            _OBJECT,
            [key_ids.setdefault(key, len(key_ids)) for key, _ in fields],
            [item for _, item in fields],
        )
    if isinstance(value, list):
        return _encode_container(
            _ARRAY,
            [],
            [
                _encode_variant_value(item, max_depth - 1, key_ids, next_prefix)
                for item in value
                if max_depth
            ],
        )
    if isinstance(value, str):
        return (
            struct.pack("<BI", _STRING, len(content := utf8(next_prefix() + value)))
            + content
        )
    if value is None or isinstance(value, bool):
        return bytes([{None: _NULL, True: _TRUE, False: _FALSE}[value]])
    if isinstance(value, int) and -(2**63) <= value < 2**63:
        return struct.pack("<Bq", _LONG, value)
    return struct.pack("<Bd", _DOUBLE, float(to_canonical_json(value)))


def _encode_container(
    header_byte: int, field_ids: list[int], items: list[bytes]
) -> bytes:
    header_ints = [len(items), *field_ids, *accumulate(map(len, items), initial=0)]
    return struct.pack(f"<B{len(header_ints)}I", header_byte, *header_ints) + b"".join(
        items
    )

"""JSON merge patches (RFC 7396) over arrays of documents.

Documents can be arbitrarily nested and Spark expressions cannot recurse, so these are Python Arrow UDFs. They
process each row independently, need no shuffle, and return typed values to avoid parsing the JSON twice.
"""

import json
import math
from collections.abc import Callable, Iterable, Sequence
from decimal import Decimal
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from recordloom.functions.deep_json import (
    any_depth,
    make_json_parser,
    to_canonical_json,
    json_type_name,
    unique_members,
    utf8,
)

_STRING_LIST_TYPE = pa.list_(pa.string())
_VALUE_FIELDS = {
    "value_type": pa.string(),
    "text_value": pa.string(),
    "number_value": pa.float64(),
    "json_value": pa.string(),
}
_LEAVES_TYPE = pa.list_(
    pa.struct({"pointer": pa.string(), **_VALUE_FIELDS, "layer_no": pa.int32()})
)
_MEMBERS_TYPE = pa.list_(
    pa.struct({**_VALUE_FIELDS, "keys": _STRING_LIST_TYPE, "rounded_off": pa.int8()})
)
_SECTIONS_TYPE = pa.list_(pa.struct({"name": pa.string(), "section": pa.string()}))


@arrow_udf(from_arrow_type(pa.string()))
def merged_document(layers: pa.Array) -> pa.Array:
    """Apply an array of patches to ``{}``, skipping null elements.

    Returns canonical JSON, or null if any patch is not a JSON object or has duplicate keys.
    """
    return _map_patch_stacks(
        lambda patches: to_canonical_json(_merge_patches(patches)), pa.string(), layers
    )


@arrow_udf(from_arrow_type(_LEAVES_TYPE))
def merged_leaves(layers: pa.Array) -> pa.Array:
    """Return the leaves of ``merged_document``, each with the index of the last patch that contains its pointer.

    ``text_value`` holds a string or a boolean as text. ``number_value`` holds a number or an array's length.
    """
    return _map_patch_stacks(
        lambda patches: _collect_leaves([], _merge_patches(patches), patches, []),
        _LEAVES_TYPE,
        layers,
    )


@arrow_udf(from_arrow_type(_MEMBERS_TYPE))
def merged_members(layers: pa.Array, paths: pa.Array) -> pa.Array:
    """Look up ``paths``, a JSON array of key arrays, in ``merged_document``. Missing paths return null.

    Values are typed like leaves, and objects also include their ``keys``. An empty path returns the whole document.
    ``rounded_off`` is the sign of the exact number minus its double approximation, ``number_value``.
    """
    parse_paths = cache(json.loads)

    def extract_members(patches: list[dict], paths_json: str) -> list[tuple | None]:
        merged = _merge_patches(patches)
        values = (
            None if path is None else reduce(_get_child, path, merged)
            for path in parse_paths(paths_json)
        )
        return [None if value is None else _describe_member(value) for value in values]

    return _map_patch_stacks(extract_members, _MEMBERS_TYPE, layers, paths.to_pylist())


@arrow_udf(from_arrow_type(_SECTIONS_TYPE))
def patch_sections(layers: pa.Array) -> pa.Array:
    """Return each object-valued top-level member as a separate patch, or null if any input patch is invalid."""

    def extract_sections(patches: list[dict]) -> list[tuple]:
        members = (member for patch in patches for member in patch.items())
        return [
            (utf8(name), to_canonical_json(value))
            for name, value in members
            if isinstance(value, dict)
        ]

    return _map_patch_stacks(extract_sections, _SECTIONS_TYPE, layers)


@arrow_udf(from_arrow_type(_STRING_LIST_TYPE))
def squashed_patches(layers: pa.Array) -> pa.Array:
    """Squash any number of valid patches into two that have the same effect on any document.

    The first deletes every path that the patches replace or delete, and the second sets the final values.
    """
    return _map_patch_stacks(
        lambda patches: [
            to_canonical_json(reduce(_accumulate_deletions, patches, {})),
            to_canonical_json(_merge_patches(patches)),
        ],
        _STRING_LIST_TYPE,
        layers,
    )


def pointer_step(key: str) -> str:
    """Encode a key as a JSON Pointer (RFC 6901) segment, including the leading slash."""
    return "/" + key.replace("~", "~0").replace("/", "~1")


def pointer_keys(pointer: str) -> list[str]:
    """Split a JSON Pointer into its unescaped keys."""
    if pointer and not pointer.startswith("/"):
        raise ValueError(f"a JSON Pointer starts with a slash, unlike {pointer!r}")
    return [
        segment.replace("~1", "/").replace("~0", "~")
        for segment in pointer.split("/")[1:]
    ]


def _map_patch_stacks(
    func: Callable, result_type: pa.DataType, layers: pa.Array, *extra_columns: Iterable
) -> pa.Array:
    """Apply ``func`` to each row's patches, returning null unless all are objects. Parsing is cached per batch."""
    parse_json = make_json_parser(unique_members)

    @cache
    def parse_patch(text: str | None) -> object:
        try:
            return {} if text is None else parse_json(text)
        except ValueError:
            return None

    results = []
    with any_depth():
        for raw_patches, *row_args in zip(layers.to_pylist(), *extra_columns):
            patches = (
                [None] if raw_patches is None else list(map(parse_patch, raw_patches))
            )
            results.append(
                func(patches, *row_args)
                if all(isinstance(patch, dict) for patch in patches)
                else None
            )
    return pa.array(results, result_type)


def _merge_patches(patches: Sequence[dict]) -> dict:
    return reduce(_apply_patch, patches, {})


def _apply_patch(target: object, patch: object) -> object:
    if not isinstance(patch, dict):
        return patch
    merged = dict(target) if isinstance(target, dict) else {}
    for key, value in patch.items():
        if value is None:
            merged.pop(key, None)
        else:
            merged[key] = _apply_patch(merged.get(key), value)
    return merged


def _accumulate_deletions(erasures: dict | None, patch: object) -> dict | None:
    if erasures is None or not isinstance(patch, dict):
        return None
    return erasures | {
        key: _accumulate_deletions(erasures.get(key, {}), value)
        for key, value in patch.items()
    }


def _collect_leaves(
    leaves: list[tuple], merged: dict, patches: Sequence[object], segments: list[str]
) -> list[tuple]:
    for key, value in merged.items():
        child_patches = [_get_child(patch, key) for patch in patches]
        segments.append(pointer_step(key))
        if isinstance(value, dict) and value:
            _collect_leaves(leaves, value, child_patches, segments)
        else:
            layer_no = max(
                index for index, child in enumerate(child_patches) if child is not None
            )
            leaves.append((utf8("".join(segments)), *_to_typed_value(value), layer_no))
        segments.pop()
    return leaves


def _get_child(value: object, key: str | None) -> object:
    return value.get(key) if isinstance(value, dict) else None


def _to_typed_value(value: object) -> tuple:
    value_type = json_type_name(value)
    json_value = to_canonical_json(value)
    text_value = (
        utf8(value)
        if value_type == "string"
        else json_value if value_type == "boolean" else None
    )
    return (
        value_type,
        text_value,
        (
            float(json_value)
            if value_type == "number"
            else len(value) if value_type == "array" else None
        ),
        json_value,
    )


def _describe_member(value: object) -> tuple:
    value_type, _, number_value, json_value = typed_value = _to_typed_value(value)
    rounding_sign = 0
    if value_type == "number" and value != number_value and math.isfinite(number_value):
        rounding_sign = int(
            Decimal(json_value).compare(Decimal(repr(number_value)))
            if number_value
            else math.copysign(1, number_value)
        )
    return (
        *typed_value,
        list(map(utf8, value)) if value_type == "object" else None,
        rounding_sign,
    )

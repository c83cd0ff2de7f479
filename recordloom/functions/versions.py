"""Parsing of release versions and version ranges.

A version A.B.C is encoded as a single decimal with nine digits per part, so versions compare numerically and every
range is a closed interval.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_min,
    concat,
    forall,
    get,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    when,
)

_PART_PATTERN = "[0-9]{1,9}"
_VERSION_PATTERN = rf"{_PART_PATTERN}\.{_PART_PATTERN}\.{_PART_PATTERN}"
_COMPARISON_PATTERN = rf"[<>]=?{_VERSION_PATTERN}(?:-0)?"
_MAX_PART = "999999999"
_RELEASE_NUMBER_TYPE = "decimal(28,0)"


def parse_release_number(version: Column) -> Column:
    """Parse ``A.B.C`` or ``A.B.C+build`` into a release number. Return null for prereleases and invalid input."""
    return when(
        version.rlike(rf"\A{_VERSION_PATTERN}(?:\+|\z)"),
        _number(substring_index(version, "+", 1)),
    )


def parse_range_bounds(version_range: Column) -> Column:
    """Parse a range into its inclusive ``lowest`` and ``highest`` release numbers. Return null for an invalid range.

    Supports ``A.B.C``, ``~A.B.C``, ``A.B.x``, ``A.x.x``, and comparisons such as ``>=1.2.0 <2.0.0-0``.
    """
    base_version = regexp_extract(version_range, _VERSION_PATTERN, 0)
    max_patch_version = concat(
        substring_index(base_version, ".", 2), lit(f".{_MAX_PART}")
    )
    comparisons = split(version_range, " ")
    return (
        when(
            version_range.rlike(rf"\A{_VERSION_PATTERN}\z"),
            _make_bounds(_number(version_range), _number(version_range)),
        )
        .when(
            version_range.rlike(rf"\A~{_VERSION_PATTERN}\z"),
            _make_bounds(_number(base_version), _number(max_patch_version)),
        )
        .when(
            version_range.rlike(rf"\A{_PART_PATTERN}\.(?:{_PART_PATTERN}|x)\.x\z"),
            _make_bounds(
                *(
                    _number(regexp_replace(version_range, "x", part))
                    for part in ("0", _MAX_PART)
                )
            ),
        )
        .when(
            forall(
                comparisons,
                lambda comparison: comparison.rlike(rf"\A{_COMPARISON_PATTERN}\z"),
            ),
            _make_bounds(
                array_max(transform(comparisons, _lower_bound)),
                array_min(transform(comparisons, _upper_bound)),
            ),
        )
    )


def _number(version: Column) -> Column:
    parts = split(version, r"\.")
    return concat(
        *(lpad(get(parts, index), len(_MAX_PART), "0") for index in range(3))
    ).try_cast(_RELEASE_NUMBER_TYPE)


def _make_bounds(lowest: Column, highest: Column) -> Column:
    return struct(
        lowest.cast(_RELEASE_NUMBER_TYPE).alias("lowest"),
        highest.cast(_RELEASE_NUMBER_TYPE).alias("highest"),
    )


def _lower_bound(comparison: Column) -> Column:
    """Return the inclusive lower bound. ``A.B.C-0`` sorts just before A.B.C, so even ``>A.B.C-0`` includes A.B.C."""
    release_number = _number(regexp_extract(comparison, _VERSION_PATTERN, 0))
    is_inclusive = comparison.startswith(">=") | comparison.endswith("-0")
    return (
        when(comparison.startswith("<"), 0)
        .when(is_inclusive, release_number)
        .otherwise(release_number + 1)
    )


def _upper_bound(comparison: Column) -> Column:
    release_number = _number(regexp_extract(comparison, _VERSION_PATTERN, 0))
    is_inclusive = comparison.startswith("<=") & ~comparison.endswith("-0")
    max_release_number = lit(Decimal(3 * _MAX_PART))
    return (
        when(comparison.startswith(">"), max_release_number)
        .when(is_inclusive, release_number)
        .otherwise(release_number - 1)
    )

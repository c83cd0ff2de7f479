"""Building blocks for validation rules and lookup tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    create_map,
    lit,
    transform,
    try_element_at,
    when,
)


def first_matching_label(conditions: Mapping[object, Column]) -> Column:
    """Return the label of the first true condition, or null. Later conditions are not evaluated."""
    if not conditions:
        return lit(None).cast("string")
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, lit(label))
    for label, condition in remaining:
        case_expr = case_expr.when(condition, lit(label))
    return case_expr


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions as an array."""
    labels = array(
        *(when(condition, lit(label)) for label, condition in conditions.items())
    )
    return array_except(labels, array(lit(None).cast("string")))


def is_not_true(condition: Column) -> Column:
    """Return true if the condition is false or null, so that a null result also fails validation."""
    return ~coalesce(condition, lit(False))


def as_map(entries: Mapping[object, object]) -> Column:
    """Build a map column with literal keys and literal or column values."""
    return create_map(*(lit(item) for entry in entries.items() for item in entry))


def decode(code: Column, mapping: Mapping[object, object]) -> Column:
    """Look up ``code`` in a small mapping, returning null if it is missing."""
    return try_element_at(as_map(mapping), code)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once and reuse it in ``body``, where Spark would otherwise recompute it."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]

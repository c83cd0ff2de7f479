"""Row validation and table constraints. Invalid rows get a reject reason instead of failing the job."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    size,
    when,
)

from recordloom.functions.rules import (
    all_matching_labels,
    first_matching_label,
    is_not_true,
)

REJECT_REASON = "reject_reason"


def with_reject_reason(
    df: DataFrame, reject_conditions: Mapping[str, Column]
) -> DataFrame:
    """Add ``reject_reason``: the name of the first matching reject condition, or null for a valid row."""
    return df.withColumn(REJECT_REASON, first_matching_label(reject_conditions))


def filter_valid_rows(
    df: DataFrame, reject_conditions: Mapping[str, Column]
) -> DataFrame:
    """Return the rows that match none of the reject conditions."""
    return df.filter(first_matching_label(reject_conditions).isNull())


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows without a reject reason and drop that column."""
    return validated_df.filter(col(REJECT_REASON).isNull()).drop(REJECT_REASON)


def filter_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows to quarantine, including their reject reason."""
    return validated_df.filter(col(REJECT_REASON).isNotNull())


def route_to_table(table: str) -> Column:
    """Return each validated row's target table: ``table`` if accepted, otherwise ``quarantine``."""
    return when(col(REJECT_REASON).isNull(), table).otherwise("quarantine")


def null_if_rejected(value: Column) -> Column:
    """Return ``value`` for accepted rows and null for rejected ones."""
    return when(col(REJECT_REASON).isNull(), value)


@dataclass(frozen=True)
class Rule:
    """A validation rule that fails on false or null. It is skipped for tables missing a column in ``needs``."""

    reason: str
    requirement: Column
    needs: Sequence[str] = ()


def validate_rows(df: DataFrame, *rule_groups: Sequence[Rule]) -> DataFrame:
    """Apply rule groups in order, outermost first, and use each row's first failure as its reject reason."""
    applicable_rules = [
        rule
        for group in rule_groups
        for rule in group
        if set(rule.needs) <= set(df.columns)
    ]
    reasons = (
        when(is_not_true(rule.requirement), rule.reason) for rule in applicable_rules
    )
    return df.withColumn(REJECT_REASON, coalesce(*reasons, lit(None).cast("string")))


@dataclass(frozen=True)
class ColumnConstraints:
    """Constraints declared on a column. Parquet does not enforce any of them."""

    not_null: bool = False
    max_length: int | None = None
    unsigned: bool = False
    between: tuple[int, int] | None = None
    one_of: Sequence[str] | None = None

    def conditions(self, column_name: str) -> dict[str, Column]:
        """Return the constraints as named conditions. All except not-null evaluate to null for a null value."""
        value = col(column_name)
        conditions = {}
        if self.not_null:
            conditions[f"{column_name}_not_null"] = value.isNotNull()
        if self.max_length is not None:
            conditions[f"{column_name}_length"] = length(value) <= self.max_length
        if self.unsigned:
            conditions[f"{column_name}_unsigned"] = value >= 0
        if self.between is not None:
            conditions[f"{column_name}_range"] = value.between(*self.between)
        if self.one_of is not None:
            conditions[f"{column_name}_enum"] = value.isin(*self.one_of)
        return conditions

    def is_broken(self, column_name: str) -> Column:
        """Return whether the column's value violates any constraint."""
        return (
            size(
                all_matching_labels(
                    {
                        label: ~check
                        for label, check in self.conditions(column_name).items()
                    }
                )
            )
            > 0
        )


def column_conditions(
    constraints: Mapping[str, ColumnConstraints],
) -> dict[str, Column]:
    """Return the constraints of all columns as named conditions."""
    return {
        label: check
        for name, spec in constraints.items()
        for label, check in spec.conditions(name).items()
    }


def check_conditions(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Return one row per input row and failed check, in a single scan. As in SQL, a check fails only when false."""
    return df.withColumn(
        "constraint_name",
        explode(all_matching_labels({name: ~check for name, check in checks.items()})),
    )


def check_columns(
    df: DataFrame, constraints: Mapping[str, ColumnConstraints]
) -> DataFrame:
    """Return one row per input row and violated column constraint."""
    return check_conditions(df, column_conditions(constraints))


def check_unique(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column, primary: bool = False
) -> DataFrame:
    """Return the keys that violate a unique constraint, with their ``row_count`` and any ``extra_aggs``.

    A key containing a null never violates a unique constraint, but always violates a primary key constraint.
    """
    has_null = array_contains(array(*(col(key).isNull() for key in keys)), True)
    candidates_df = df if primary else df.filter(~has_null)
    key_counts_df = candidates_df.groupBy(*keys).agg(
        count("*").alias("row_count"), *extra_aggs
    )
    return key_counts_df.filter((col("row_count") > 1) | has_null)

"""Lossless serialization of typed records to and from JSON Lines."""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, to_json, try_validate_utf8, when
from pyspark.sql.types import StructField, StructType

from recordloom.functions import strict_json
from recordloom.functions.times import ROUND_TRIP_FORMAT

_JSON_OPTIONS = {"timestampFormat": ROUND_TRIP_FORMAT, "timeZone": "UTC"}


def member_name(column: str) -> str:
    """Convert a snake_case column name to camelCase."""
    first, *rest = column.split("_")
    return first + "".join(word.capitalize() for word in rest)


def write_records(df: DataFrame, folder: str) -> None:
    """Write one JSON line per row, with camelCase field names."""
    df.toDF(*map(member_name, df.columns)).write.options(**_JSON_OPTIONS).json(
        folder, lineSep="\n"
    )


def read_records(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a folder of JSON Lines with camelCase field names using ``parse_lines``, ignoring unknown fields."""
    lines_df = spark.read.text(folder, lineSep="\n").withColumnRenamed("value", "line")
    return parse_lines(lines_df, schema, member_name, allow_others=True)


def to_json_line(record: Column) -> Column:
    """Serialize a struct to one line of JSON, with timestamps in the round-trip UTC format."""
    return to_json(record, _JSON_OPTIONS)


def parse_lines(
    lines_df: DataFrame,
    schema: StructType,
    name_mapper: Callable[[str], str] = str,
    allow_others: bool = False,
) -> DataFrame:
    """Parse each ``line``, returning the ``schema`` columns, the input columns and a ``fits`` validity flag.

    A line is valid if it is a single JSON object whose fields are declared in the schema and are null, absent, or
    exactly representable in their type; non-nullable fields require a value. Types are never inferred or coerced.
    Spark's built-in parser is fast but lenient, so its result is used only if it serializes back to the identical
    line. All other lines are validated field by field.
    """
    json_schema = StructType(
        [StructField(name_mapper(field.name), field.dataType) for field in schema]
    )
    lenient_df = lines_df.withColumn("_guess", from_json("line", json_schema))
    is_exact = col("_is_exact")
    parsed_df = lenient_df.withColumn(
        "_is_exact", to_json_line(col("_guess")).eqNullSafe(col("line"))
    )
    parsed_df = parsed_df.withColumn(
        "_value", strict_json.parse_strict(when(~is_exact, try_validate_utf8("line")))
    )

    strict_record, is_valid = strict_json.cast_variant(
        col("_value"), json_schema, allow_others
    )
    records_df = parsed_df.withColumn(
        "_record", when(is_exact, col("_guess")).otherwise(strict_record)
    )
    values = {name: col("_record")[name_mapper(name)] for name in schema.names}
    required = [
        col("_record"),
        *(values[field.name] for field in schema if not field.nullable),
    ]
    is_valid = reduce(
        and_, (value.isNotNull() for value in required), is_exact | is_valid
    )
    return records_df.select(
        *(value.alias(name) for name, value in values.items()),
        *lines_df.columns,
        is_valid.alias("fits")
    )

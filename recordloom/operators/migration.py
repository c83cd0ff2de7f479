"""Schema changes that Parquet tables do not support in place, batched into a single rewrite."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr


@dataclass(frozen=True)
class Migration:
    """An immutable schema migration builder holding a table's rows and its column defaults (as SQL expressions).

    Each step validates column names eagerly, so an invalid migration fails before anything is written.
    """

    rows: DataFrame
    defaults: dict[str, str] = field(default_factory=dict)

    def add(self, name: str, data_type: str, default: str = "NULL") -> "Migration":
        """Add a column and backfill existing rows with its default."""
        self._require_absent(name)
        return Migration(
            self.rows.withColumn(name, expr(default).cast(data_type)),
            {**self.defaults, name: default},
        )

    def drop(self, name: str) -> "Migration":
        """Drop a column and its default."""
        self._require(name)
        return Migration(
            self.rows.drop(name),
            {column: sql for column, sql in self.defaults.items() if column != name},
        )

    def retype(self, name: str, data_type: str) -> "Migration":
        """Cast a column to another type."""
        self._require(name)
        return Migration(
            self.rows.withColumn(name, col(name).cast(data_type)), self.defaults
        )

    def rename(self, name: str, new_name: str) -> "Migration":
        """Rename a column, preserving its position and default."""
        self._require(name)
        self._require_absent(new_name)
        defaults = {
            new_name if column == name else column: sql
            for column, sql in self.defaults.items()
        }
        return Migration(self.rows.withColumnRenamed(name, new_name), defaults)

    def set_default(self, name: str, default: str) -> "Migration":
        """Set a column's default for future inserts. Existing nulls are not backfilled."""
        self._require(name)
        return Migration(self.rows, {**self.defaults, name: default})

    def _require(self, name: str) -> None:
        if name not in self.rows.columns:
            raise ValueError(f"the table has no column named {name}")

    def _require_absent(self, name: str) -> None:
        if name.lower() in map(str.lower, self.rows.columns):
            raise ValueError(f"the table has a column named {name} already")

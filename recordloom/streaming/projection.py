"""Read model of each customer's submitted orders and payments, per currency."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from recordloom.functions.money import total_or_zero
from recordloom.operators.events import (
    ORDER_SUBMITTED,
    PAYMENT_AUTHORIZED,
    deduplicate_deliveries,
)
from recordloom.operators.relational import sum_or_zero
from recordloom.sources.outputs import Draft, Output
from recordloom.streaming.history import BatchHistory
from recordloom.streaming.inbox import Inbox
from recordloom.streaming.upserts import (
    KeyedTable,
    empty_dataframe,
    filter_history_by_keys,
)

MISSING_CURRENCY = "<missing>"
EVENT_COLUMNS = ["event_type", "order_id", "customer_id", "occurred_at", "total"]

_FACTS_TABLE = "projected_events"
_KEY_COLUMNS = ["customer_id", "currency"]
_READ_MODEL_SCHEMA = """
    customer_id bigint, currency string, submitted_orders bigint, billed decimal(38,2), authorized decimal(38,2),
    last_event_at timestamp"""


def rebuild_read_model(deliveries: DataFrame) -> DataFrame:
    """Recompute the full read model from the event log."""
    facts = _extract_facts(deduplicate_deliveries(deliveries, *EVENT_COLUMNS))
    return _aggregate_deltas(
        _build_deltas(facts, _select_submitted_orders(facts).distinct())
    )


@dataclass(frozen=True)
class CustomerProjection:
    """Incrementally maintains the read model in an output folder, upserting the rows affected by each batch."""

    output: Output

    def run(self, deliveries: DataFrame) -> DataFrame:
        """Process all available deliveries and return the stored read model."""

        def process_batch(batch: DataFrame, draft: Draft) -> None:
            draft.write_all(
                self._upsert(self._history().add(_extract_facts(batch), draft))
            )

        Inbox(self.output).consume_firsts(
            deliveries, process_batch, relevant=_is_projected_event()
        )
        return self.read()

    def read(self) -> DataFrame:
        """Return the read model as of the last committed batch."""
        return self._table().read()

    def additions(self, events: DataFrame) -> dict[str, DataFrame]:
        """Return the tables the next commit must write to apply ``events``. The caller must emit each event only once."""
        return {
            _FACTS_TABLE: _extract_facts(events),
            **self._upsert(_extract_facts(events)),
        }

    def _upsert(self, facts: DataFrame) -> dict[str, DataFrame]:
        """Build the read model upsert, without recounting orders that were submitted in an earlier batch."""
        prior_orders = _select_submitted_orders(
            self._history().read_or_empty(facts.schema)
        )
        batch_orders = _select_submitted_orders(facts).distinct()
        duplicate_orders = filter_history_by_keys(prior_orders, batch_orders).distinct()
        deltas = _build_deltas(
            facts, batch_orders.join(duplicate_orders, batch_orders.columns, "anti")
        )
        table = self._table()
        return table.upsert(
            _aggregate_deltas(
                table.read(only=facts.select(*_KEY_COLUMNS)).unionByName(deltas)
            )
        )

    def _history(self) -> BatchHistory:
        return BatchHistory(self.output, _FACTS_TABLE, "order_id")

    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.output,
            "read_model",
            _KEY_COLUMNS,
            empty_dataframe(self.output.spark, _READ_MODEL_SCHEMA),
        )


def _is_projected_event() -> Column:
    return col("event_type").isin(ORDER_SUBMITTED, PAYMENT_AUTHORIZED)


def _extract_facts(events: DataFrame) -> DataFrame:
    currency = coalesce("total.currency", lit(MISSING_CURRENCY)).alias("currency")
    relevant_events = events.filter(_is_projected_event())
    return relevant_events.select(
        "customer_id", currency, "order_id", "event_type", "total.amount", "occurred_at"
    )


def _select_submitted_orders(facts: DataFrame) -> DataFrame:
    return facts.filter(col("event_type") == ORDER_SUBMITTED).select(
        "order_id", *_KEY_COLUMNS
    )


def _build_deltas(facts: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Return one read model delta row for each event and each newly submitted order."""
    amounts = facts.select(
        *_KEY_COLUMNS,
        when(col("event_type") == ORDER_SUBMITTED, col("amount")).alias("billed"),
        when(col("event_type") == PAYMENT_AUTHORIZED, col("amount")).alias(
            "authorized"
        ),
        col("occurred_at").alias("last_event_at"),
    )
    return amounts.unionByName(
        new_orders.select(*_KEY_COLUMNS, lit(1).alias("submitted_orders")),
        allowMissingColumns=True,
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*_KEY_COLUMNS).agg(
        sum_or_zero("submitted_orders").alias("submitted_orders"),
        total_or_zero(F.sum("billed")).alias("billed"),
        total_or_zero(F.sum("authorized")).alias("authorized"),
        F.max("last_event_at").alias("last_event_at"),
    )

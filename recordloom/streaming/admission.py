"""Authentication and replay protection for a stream of signed requests."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from recordloom.operators.requests import (
    ACCEPTED,
    NONCE_KEY,
    authenticate_requests,
    replay_verdict,
    with_highest_sequence,
)
from recordloom.plans.joins import attach, lookup
from recordloom.sources.outputs import Draft, Output
from recordloom.streaming.consumer import filter_new_entries
from recordloom.streaming.inbox import InboxBatch, Inbox
from recordloom.streaming.upserts import (
    KeyedTable,
    empty_dataframe,
    read_committed_rows,
)


def admit_requests(
    requests: DataFrame, output: Output, key: bytes, max_age: timedelta
) -> DataFrame:
    """Route requests to the ``accepted`` and ``quarantine`` tables, and return all requests with their verdicts.

    Authentication tags are verified before any state is updated. An ``Inbox`` tracks the first use of each nonce and
    the ``senders`` table stores each sender's highest sequence number, so a micro-batch never rereads past requests.
    """
    checked_stream = authenticate_requests(requests, key, max_age)
    is_authentic = col("verdict").isNull()
    senders = KeyedTable(
        output,
        "senders",
        ["sender"],
        empty_dataframe(output.spark, "sender string, seq_no bigint"),
    )

    def process_batch(batch: InboxBatch, draft: Draft) -> None:
        checked_df = filter_new_entries(batch.flagged(), "request_id", output, draft)
        authentic_df = checked_df.filter(is_authentic).select(
            "request_id", "sender", "seq_no", "is_first"
        )
        sender_state_df = senders.read(only=authentic_df.select("sender"))
        joined_df = lookup(
            with_highest_sequence(authentic_df),
            sender_state_df.withColumnRenamed("seq_no", "_known"),
            "sender",
        )
        replay_status = replay_verdict(
            col("is_first"), greatest("highest_seq_no", "_known")
        )
        replays_df = joined_df.select(
            "request_id", replay_status.alias("replay")
        ).filter(col("replay") != ACCEPTED)

        verdict = coalesce("verdict", "replay", lit(ACCEPTED))
        verdicts_df = attach(checked_df, replays_df, "request_id").withColumn(
            "verdict", verdict
        )
        route = when(col("verdict") == ACCEPTED, "accepted").otherwise("quarantine")
        draft.write_routed(
            verdicts_df,
            route,
            dict.fromkeys(["accepted", "quarantine"], checked_stream.columns),
        )
        seq_numbers_df = sender_state_df.unionByName(
            authentic_df.select(*sender_state_df.columns)
        )
        draft.write_all(
            senders.upsert(
                seq_numbers_df.groupBy("sender").agg(F.max("seq_no").alias("seq_no"))
            )
        )

    Inbox(output, NONCE_KEY, "request_id").consume(
        checked_stream, process_batch, claiming=is_authentic
    )
    accepted_df, quarantined_df = (
        read_committed_rows(output, table, checked_stream.schema)
        for table in ("accepted", "quarantine")
    )
    return accepted_df.unionByName(quarantined_df)

"""The outbox relay and inbox patterns for at-least-once messaging."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from recordloom.operators.events import is_pending_publication, to_public_events
from recordloom.sources import folders
from recordloom.sources.outputs import Draft, Output
from recordloom.streaming.inbox import Inbox
from recordloom.streaming.upserts import read_committed_rows


def ingest_into_inbox(deliveries: DataFrame, inbox: Inbox) -> DataFrame:
    """Append the first delivery of each event to the ``inbox`` table exactly once, and return that table."""
    inbox.consume_firsts(deliveries, lambda events, draft: draft.write("inbox", events))
    return read_committed_rows(inbox.output, "inbox", deliveries.schema)


def relay_outbox(deliveries: DataFrame, output: Output, publish_dir: str) -> DataFrame:
    """Publish pending events as JSON Lines, record them in ``sent``, and return the deduplicated published events.

    The ``sent`` rows are committed only after the JSON is written. A failure in between republishes the batch, so a
    subscriber may see an event twice but never misses one.
    """

    def publish_batch(events: DataFrame, draft: Draft) -> None:
        sent_events = draft.write(
            "sent", to_public_events(events).withColumn("sent_at", current_timestamp())
        )
        sent_events.drop("sent_at").write.mode("append").json(publish_dir)

    folders.make_folder(output.spark, publish_dir)
    Inbox(output).consume_firsts(
        deliveries, publish_batch, relevant=is_pending_publication()
    )
    return (
        output.spark.read.schema(to_public_events(deliveries).schema)
        .json(publish_dir, mode="FAILFAST")
        .distinct()
    )

"""Quarantine invalid messages in the dead-letter table and replay the repairable ones."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.operators.events import (
    REPAIRABLE_REASONS,
    decode_event,
    encode_event,
    reject_malformed,
    repair_events,
)
from roadflow.sources.queue import Queue
from roadflow.sources.scratch import materialize
from roadflow.sources.table import Batch, Table
from roadflow.streaming.run import cached

_REPLAY_PREFIX = "replay-"


def quarantine_messages(
    messages: DataFrame, dead_letters: Table, batch: Batch | None = None
) -> None:
    """Append invalid messages to `dead_letters` with their rejection reason and raw payload."""
    dead_letters.append(reject_malformed(decode_event(messages))[1], batch)


def replay_dead_letters(
    dead_letters: Table, lake: DataFrame, queue: Queue
) -> DataFrame:
    """Repair and republish dead letters, then remove the replayed ones from the table.

    Returns every repair attempt, with a `repaired` flag indicating success. A repaired message keeps
    its `delivery_seq`, so the queue itself records what was replayed and a crash between the two
    writes cannot cause duplicates to be published.
    """
    repairable = dead_letters.read().filter(F.col("reason").isin(*REPAIRABLE_REASONS))
    with cached(decode_event(repairable.drop("reason", "missing_fields"))) as rejected:
        attempts = materialize(repair_events(rejected, lake), "repairs")

    def exclude_replayed(df: DataFrame) -> DataFrame:
        return df.join(
            queue.read(named=_REPLAY_PREFIX),
            ["delivery_seq", "enqueued_at"],
            "left_anti",
        )

    pending = exclude_replayed(attempts.filter("repaired"))
    if not pending.isEmpty():
        queue.publish(
            pending.withColumn("body", encode_event()), f"{_REPLAY_PREFIX}{uuid4().hex}"
        )
    dead_letters.replace(exclude_replayed(dead_letters.read()))
    return attempts

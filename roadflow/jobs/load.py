"""Main load job: count vehicles for queued events and load the results into the star schema."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.times import load_time
from roadflow.operators.counting import Counter, fact_rows
from roadflow.operators.events import (
    decode_event,
    dim_image_rows,
    reject_malformed,
    get_valid_events,
    to_work_items,
)
from roadflow.operators.keys import join_skewed_lookup, anti_join_history
from roadflow.sources.buckets import Buckets
from roadflow.sources.lake import Lake
from roadflow.sources.table import Batch
from roadflow.sources.warehouse import Warehouse
from roadflow.streaming.run import StreamRun, cached

log = logging.getLogger(__name__)


def load_dim_images(
    warehouse: Warehouse, items: DataFrame, batch: Batch | None
) -> None:
    """Upsert the first event of each image into the image dimension."""
    warehouse.images.upsert(dim_image_rows(items), batch)


def load_facts(warehouse: Warehouse, frames: DataFrame, batch: Batch | None) -> None:
    """Append five fact rows for each counted frame."""
    warehouse.facts.append(fact_rows(frames), batch)


def load_image_dimension(
    warehouse: Warehouse, messages: DataFrame, batch: Batch | None = None
) -> None:
    """Load the image dimension from a batch of messages, without counting vehicles."""
    with cached(to_work_items(get_valid_events(messages), load_time())) as items:
        if not items.isEmpty():
            load_dim_images(warehouse, items, batch)


def add_delivery_outcomes(
    items: DataFrame, stored_events: DataFrame, item_count: int
) -> DataFrame:
    """Add `outcome`: `loaded` for a new event's first delivery, else `repeat` or `already_stored`."""
    first_deliveries = items.groupBy("event_id").agg(
        F.min("delivery_seq").alias("first_seq")
    )
    outcome = (
        F.when(F.isnull("first_seq"), "already_stored")
        .when(F.expr("delivery_seq = first_seq"), "loaded")
        .otherwise("repeat")
    )
    new_events = anti_join_history(
        first_deliveries, stored_events, ["event_id"], item_count
    )
    joined = join_skewed_lookup(items, new_events, "event_id", how="left")
    return joined.withColumn("outcome", outcome).drop("first_seq")


@dataclass(frozen=True)
class QueueLoad:
    """Loads queue messages into a warehouse.

    By default, every valid message loads a frame. With `once_per_event`, redelivered events are
    deduplicated and each message's outcome is recorded in the `deliveries` table. `load_time` is the
    fallback for malformed capture times and defaults to each batch's processing time.
    """

    warehouse: Warehouse
    lake: Lake | Buckets
    count: Counter
    once_per_event: bool = False
    load_time: datetime | None = None

    def run(self, messages: DataFrame, run: StreamRun) -> None:
        """Load a stream of messages. A batch is committed only after all of its writes succeed."""
        run.consume(messages, self.load_batch)

    def load_batch(self, messages: DataFrame, batch: Batch) -> None:
        """Write dead letters, image rows and facts, in that order. Retries skip completed writes."""
        if self.warehouse.facts.has(batch):
            return
        with cached(decode_event(messages)) as decoded:
            total_count, invalid_count = decoded.agg(
                F.count("*"), F.count("reason")
            ).first()
            log.info(
                "batch %d: %d messages, %d invalid",
                batch.number,
                total_count,
                invalid_count,
            )
            events, rejected = reject_malformed(decoded)
            if invalid_count:
                self.warehouse.dead_letters.append(rejected, batch)
            if total_count == invalid_count:
                return
            items = to_work_items(events, self.load_time or load_time())
            if self.once_per_event:
                self._load_new(items, total_count - invalid_count, batch)
            else:
                self._load(items, batch)

    def _load_new(self, items: DataFrame, item_count: int, batch: Batch) -> None:
        outcomes = add_delivery_outcomes(
            items, self.warehouse.stored_events(), item_count
        )
        with cached(outcomes) as deliveries:
            self.warehouse.deliveries.append(deliveries, batch)
            new_items = deliveries.filter("outcome = 'loaded'")
            if not new_items.isEmpty():
                self._load(new_items, batch)

    def _load(self, items: DataFrame, batch: Batch) -> None:
        load_dim_images(self.warehouse, items, batch)
        load_facts(self.warehouse, self.count(items, self.lake.read(items)), batch)

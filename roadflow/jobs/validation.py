"""Validate rows against data quality rules and quarantine those that fail.

Valid and invalid rows go to the `clean` and `quarantine` partitions of one table in a single write,
so a row can neither end up in both nor be lost between two writes.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.operators.frames import FRAME_KEY
from roadflow.operators.quality import check_frames, check_uploads
from roadflow.sources.scratch import materialize
from roadflow.sources.table import Partitioning, Table
from roadflow.sources.warehouse import Warehouse

CLEAN, QUARANTINE = "clean", "quarantine"


def validated_table(warehouse: Warehouse, name: str) -> Table:
    """Return a table partitioned by validation status. Quarantined rows list their `broken_rules`."""
    status = F.when(F.isnull("broken_rules"), CLEAN).otherwise(QUARANTINE)
    return warehouse.table(
        name, partitioning=Partitioning("verdict", status, regroup=False)
    )


def validate_uploads(
    warehouse: Warehouse, requests: DataFrame, cameras: DataFrame
) -> DataFrame:
    """Validate requests, write `checked_uploads`, and return one row per request and failed rule."""
    validated = validated_table(warehouse, "checked_uploads")
    validated.replace(check_uploads(requests, cameras))
    quarantined = validated.read([QUARANTINE])
    return quarantined.select(
        "request_id", F.explode("broken_rules").alias("rule_name"), "camera_id"
    )


def validate_facts(
    warehouse: Warehouse, facts: DataFrame, vehicle_types: DataFrame, run_time: datetime
) -> DataFrame:
    """Validate facts by frame, write `checked_facts`, and return one row per frame and failed rule.

    Per-rule totals are written to `failing_frames_per_rule`.
    """
    invalid_frames = materialize(
        check_frames(facts, vehicle_types, run_time), "failing-frames"
    )
    flagged = facts.join(invalid_frames.drop("fact_rows"), list(FRAME_KEY), "left")
    validated_table(warehouse, "checked_facts").replace(
        flagged.select(*facts.columns, "broken_rules")
    )
    violations = invalid_frames.select(
        *FRAME_KEY, F.explode("broken_rules").alias("rule_name"), "fact_rows"
    )
    counts_by_rule = violations.groupBy("rule_name").agg(F.count("*").alias("frames"))
    warehouse.table("failing_frames_per_rule").replace(counts_by_rule)
    return violations

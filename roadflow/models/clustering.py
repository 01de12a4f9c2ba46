"""Cluster cameras by their daily traffic profile, using Lloyd's k-means algorithm.

The fit starts from the best of three initialisations over all cameras: MLlib's, seeded by
k-means||; farthest-first, which detects rare profiles; and a simple split by morning and evening
traffic. MLlib's `KMeans` does not accept a custom initialisation, so Lloyd's iterations run here.
"""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from roadflow.operators.frames import compute_frame_totals
from roadflow.sources.scratch import truncate_lineage

CLUSTERS = 4
BLOCKS = {
    f"hours_{start_hour:02d}_{start_hour + 3:02d}": start_hour
    for start_hour in range(0, 24, 4)
}
MORNING, EVENING = "hours_04_07", "hours_16_19"

# The fit has converged when at most this fraction of the cameras would still change cluster.
SETTLED_SHARE = 0.001
# Profiles closer than this differ only by floating-point noise.
SAME_PROFILE = 1e-12


class ClusteringResult(NamedTuple):
    """Each camera's cluster assignment, and each cluster's size and mean profile."""

    cameras: DataFrame
    centres: DataFrame


def build_camera_profiles(facts: DataFrame) -> DataFrame:
    """Compute each camera's mean total per time block in `BLOCKS`, normalised to sum to one."""
    block_means = [
        F.expr(
            f"avg(if(hour BETWEEN {start_hour} AND {start_hour + 3}, total, NULL)) AS {name}"
        )
        for name, start_hour in BLOCKS.items()
    ]
    day_total = " + ".join(BLOCKS)
    return (
        compute_frame_totals(facts)
        .withColumn("hour", F.hour("captured_at"))
        .groupBy("camera_id")
        .agg(F.count("*").alias("frames"), *block_means)
        .filter(f"{day_total} > 0")
        .selectExpr(
            "camera_id",
            "frames",
            *[f"{name} / ({day_total}) {name}" for name in BLOCKS],
        )
    )


def _squared_distances(centres: list) -> Column:
    distance_exprs = [
        " + ".join(
            f"pow({name} - ({float(value)!r}D), 2)"
            for name, value in zip(BLOCKS, centre)
        )
        for centre in centres
    ]
    return F.expr(f"array({', '.join(distance_exprs)})")


def _nearest_cluster(centres: list) -> Column:
    distances = _squared_distances(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _summarise_clusters(
    profiles: DataFrame, cluster: Column, earlier: Column
) -> list[Row]:
    """Aggregate the profiles in one pass and return a row of statistics per non-empty cluster."""
    return (
        profiles.withColumns({"cluster": cluster, "earlier": earlier})
        .groupBy("cluster")
        .agg(
            F.count("*").alias("cameras"),
            F.array(*[F.avg(name) for name in BLOCKS]).alias("centre"),
            F.expr(
                f"count(*) * ({' + '.join(f'var_pop({name})' for name in BLOCKS)}) AS spread"
            ),
            F.expr("count_if(cluster != earlier) AS arrivals"),
        )
        .orderBy("cluster")
        .take(CLUSTERS)
    )


def _rush_hour_split(profiles: DataFrame) -> Column:
    morning_avg, evening_avg = profiles.agg(F.avg(MORNING), F.avg(EVENING)).first()
    return (F.col(MORNING) > morning_avg).cast("int") * 2 + (
        F.col(EVENING) > evening_avg
    ).cast("int")


def _init_centres(profiles: DataFrame) -> list:
    """Choose initial centres from all profiles with k-means||. Needs several distinct profiles."""
    features = profiles.select(array_to_vector(F.array(*BLOCKS)).alias("features"))
    return KMeans(k=CLUSTERS, seed=0, maxIter=3).fit(features).clusterCenters()


def _reseed_empty_clusters(profiles: DataFrame, centres: list) -> list:
    """Seed each empty cluster with the profile farthest from all centres, while any is distinct."""
    while len(centres) < CLUSTERS:
        distances_df = profiles.select(
            F.array_min(_squared_distances(centres)).alias("gap"), *BLOCKS
        )
        squared_distance, *farthest = distances_df.orderBy(
            F.desc("gap"), *BLOCKS
        ).first()
        if squared_distance < SAME_PROFILE**2:
            break
        centres = [*centres, farthest]
    return centres


def _run_lloyd(
    profiles: DataFrame, initial_assignments: list[Column], max_passes: int
) -> tuple[Column, list]:
    """Iterate to convergence and return the zero-based cluster assignment and the centres."""
    candidates = [
        (initial, _summarise_clusters(profiles, initial, initial))
        for initial in initial_assignments
    ]
    next_assignment, stats = min(
        candidates, key=lambda pair: sum(row.spread for row in pair[1])
    )
    for _ in range(max_passes):
        non_empty_ids = F.lit([row.cluster for row in stats])
        cluster = (F.array_position(non_empty_ids, next_assignment) - 1).cast("int")
        centres = [row.centre for row in stats]
        next_assignment = _nearest_cluster(_reseed_empty_clusters(profiles, centres))
        stats = _summarise_clusters(profiles, next_assignment, cluster)
        reassigned_fraction = sum(row.arrivals for row in stats) / sum(
            row.cameras for row in stats
        )
        if reassigned_fraction <= SETTLED_SHARE and len(stats) <= len(centres):
            return cluster, centres
    raise RuntimeError(f"the clusters had not settled after {max_passes} passes")


def cluster_camera_profiles(
    facts: DataFrame, max_passes: int = 1000
) -> ClusteringResult:
    """Group the cameras that have data in every time block into `CLUSTERS` clusters.

    Raises `RuntimeError` if the fit does not converge within `max_passes`.
    """
    profiles = truncate_lineage(build_camera_profiles(facts))
    if first_profile := profiles.select(*BLOCKS).orderBy(*BLOCKS).first():
        farthest_centres = _reseed_empty_clusters(profiles, [first_profile])
        initial_assignments = [
            _nearest_cluster(farthest_centres),
            _rush_hour_split(profiles),
        ]
        if len(farthest_centres) == CLUSTERS:
            initial_assignments.append(_nearest_cluster(_init_centres(profiles)))
        cluster, centres = _run_lloyd(profiles, initial_assignments, max_passes)
    else:
        cluster, centres = F.lit(0), [[0.0] * len(BLOCKS)]
    assigned_df = profiles.withColumn("cluster_id", cluster)
    distance = F.sqrt(F.get(_squared_distances(centres), F.col("cluster_id")))
    return ClusteringResult(
        assigned_df.select(
            "camera_id", "frames", "cluster_id", distance.alias("centre_distance")
        ),
        assigned_df.groupBy("cluster_id").agg(
            F.count("*").alias("cameras"), *[F.avg(name).alias(name) for name in BLOCKS]
        ),
    )

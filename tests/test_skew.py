"""Check code paths for large or skewed data against brute-force results, and verify query plans."""

import re
from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.operators import alerts, proximity, spatial
from roadflow.operators.components import connected_components
from roadflow.operators.dimensions import join_camera_location
from roadflow.operators.frames import compute_range_partitioned_totals
from roadflow.operators.keys import prefilter_by_keys
from roadflow.operators.lake import (
    get_latest_image_per_camera,
    get_selected_image_details,
    read_images,
)
from roadflow.operators.quality import dedupe_facts
from roadflow.operators.ranks import build_histogram, nearest_rank_percentiles
from roadflow.operators.slices import SLICE_COLUMN
from roadflow.plans import maintenance_sql, reports, spatial_sql, trends
from roadflow.plans.catalog import named_queries
from roadflow.sources.inputs import Tables, create_local_dataframe
from tests.awkward_tables import write_tables
from tests.samples import (
    BASE_DATE,
    at,
    make_cameras_df,
    make_facts_df,
    frame,
    make_lake_df,
    make_small_star_schema,
)
from tests.support import assert_matches_sql, assert_rows_equal


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_identical_timestamps_are_partitioned_without_breaking_zero_runs(scattered):
    totals = [0] * 300 + Random(1).choices([0, 0, 0, 4], k=500)
    facts = make_facts_df(
        scattered, *[frame(f"{n:04d}", "c", BASE_DATE, t) for n, t in enumerate(totals)]
    )
    sizes = [
        row["count"]
        for row in compute_range_partitioned_totals(facts)
        .groupBy(SLICE_COLUMN)
        .count()
        .collect()
    ]
    assert max(sizes) < len(totals) / 4

    zero_runs = [
        list(run)
        for total, run in groupby(range(800), totals.__getitem__)
        if total == 0
    ]
    assert_rows_equal(
        alerts.stuck_zero_alerts(facts).select("first_event_id", "frames", "ongoing"),
        [
            (f"{run[0]:04d}", len(run), run[-1] == 799)
            for run in zero_runs
            if len(run) >= 5
        ],
    )


def test_hot_camera_uses_skew_join_when_dimension_is_not_broadcast(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    camera_id = F.expr("if(id % 9 > 0, 'hub', string(id))")
    skewed_df = session.range(9000, numPartitions=8).withColumn("camera_id", camera_id)
    joined_df = join_camera_location(
        skewed_df, make_cameras_df(session, {"hub": (1.0, 1.0), "9": (1.0, 1.0)})
    )
    assert len(joined_df.collect()) == 8001
    assert "skew=true" in get_query_plan(joined_df, capsys)


def test_image_details_keep_all_rows_of_heavily_duplicated_image(spark):
    facts = make_facts_df(spark, *[frame("e1", "north", BASE_DATE, [2, 1])] * 2001)
    star = make_small_star_schema(spark)._replace(facts=facts)
    details_df = get_selected_image_details(
        get_latest_image_per_camera(star), star, make_lake_df(spark, e1=b"ab")
    )
    assert [row[-2:] for row in details_df.collect()] == [(2, 2)] * 2001 + [
        (1, 2)
    ] * 2001


def test_dedupe_uses_small_partitions_and_avoids_sort_before_shuffle(
    spark, capsys, monkeypatch
):
    monkeypatch.setattr("roadflow.operators.keys.ROWS_PER_SHARE", 200)
    frames = [frame(f"e{n}", "c", BASE_DATE, n) for n in range(1000)]
    deduped_df = dedupe_facts(make_facts_df(spark, *frames, frame("e7", "c", at(1), 0)))
    before_shuffle = (
        get_query_plan(deduped_df, capsys).split("\n\n")[0].partition("Exchange")[2]
    )
    assert "Scan" in before_shuffle and "Sort" not in before_shuffle
    partition_counts = deduped_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(partition["count"] for partition in partition_counts) <= 400
    assert_rows_equal(
        deduped_df, [(*row, int(row[0] == "e7")) for rows in frames for row in rows]
    )


def test_dedupe_pre_aggregates_hot_event_before_shuffle(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr("roadflow.operators.keys.ROWS_PER_SHARE", 200)
    rng = Random(7)
    event_ids = ["hot"] * 300 + [None, "", *map(str, range(150))] * 2
    facts = [
        row
        for event_id in event_ids
        for row in frame(
            event_id, rng.choice("ab"), at(rng.randrange(3)), rng.randrange(3)
        )
    ]
    data_dir = write_tables(tmp_path, {"fact_traffic_flow": facts})
    deduped_df = dedupe_facts(Tables(spark, data_dir).facts)
    assert re.search(
        r"Exchange \(\d+\)\n.*SortAggregate", get_query_plan(deduped_df, capsys)
    )
    assert_matches_sql(deduped_df, maintenance_sql.DEDUPE_FACTS, data_dir)


def test_connected_components_handles_long_chains_and_hubs_across_many_tasks(spark):
    rng = Random(2)
    node_ids = [str(n) for n in rng.sample(range(10**6), 3000)]
    groups = [
        node_ids[:1500],
        node_ids[1500:2500],
        *[node_ids[n : n + 5] for n in range(2500, 3000, 5)],
    ]
    edges = [(groups[1][0], node_id) for node_id in groups[1]]
    edges += [
        edge for group in groups if group is not groups[1] for edge in pairwise(group)
    ] * 2
    edges_df = create_local_dataframe(
        spark, edges, schemas.record(a=schemas.TEXT, b=schemas.TEXT)
    )

    components_df = connected_components(edges_df, links_per_task=200)
    members = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in members) == sorted(
        sorted(group) for group in groups
    )
    assert all(component in nodes for component, nodes in members)


@pytest.mark.parametrize(
    ("latitude", "longitude"), [(48.0, 11.0), (0.001, 180.0), (90.0, 0.0)]
)
def test_dense_corridors_match_sql_including_at_antimeridian_and_pole(
    spark, tmp_path, latitude, longitude
):
    rng, cameras = Random(3), []
    for index in range(250):
        spread = rng.choice([0, 0.0005, 0.006, 0.05, 0.05])
        lon_offset = rng.uniform(-1, 1) * (180 if latitude == 90 else spread)
        coordinates = (
            latitude - rng.uniform(0, spread),
            (longitude + lon_offset + 180) % 360 - 180,
        )
        cameras.append((index, f"c{index}", "", *coordinates, BASE_DATE))
    data_dir = write_tables(tmp_path, {"dim_cameras": cameras})
    corridors_df = spatial.camera_corridors(Tables(spark, data_dir).cameras)
    assert_matches_sql(corridors_df, spatial_sql.CAMERA_CORRIDORS, data_dir)


def test_dense_camera_cluster_avoids_pairwise_explosion(spark):
    rng = Random(4)
    coordinates = {
        f"c{n}": (rng.uniform(8, 8.001), rng.uniform(1, 1.001)) for n in range(3000)
    }
    located_df = proximity.locate(make_cameras_df(spark, coordinates), 500)
    assert proximity.find_cubes_within_radius(located_df, 500).count() <= 8 * len(
        coordinates
    )


def test_dense_cluster_pairs_are_built_in_buckets_and_shuffled_without_time_series(
    scattered, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(proximity, "_CAMERAS_PER_SHARE", 8)
    rng = Random(6)
    cameras = [
        (n, f"c{n}", "", rng.uniform(8, 8.006), 1.0, BASE_DATE) for n in range(120)
    ]
    facts = [
        row
        for index in range(110)
        for hour in rng.sample(range(20, 30), 5)
        for row in frame("e", f"c{index}", at(hour), [rng.randrange(3)])
    ]
    data_dir = write_tables(
        tmp_path, {"dim_cameras": cameras, "fact_traffic_flow": facts}
    )
    tables = Tables(scattered, data_dir)
    pairs_df = spatial.neighbour_correlation(tables.facts, tables.cameras)
    shuffles = re.findall(
        r"\) Exchange\nInput .*camera_a#.*camera_b#.*", get_query_plan(pairs_df, capsys)
    )
    assert len(shuffles) == 1 and not re.search(r"\b[ab]#", shuffles[0])
    assert_matches_sql(pairs_df, spatial_sql.NEIGHBOUR_CORRELATION, data_dir)


def test_percentiles_are_exact_for_widely_spread_values(scattered):
    rng = Random(5)
    groups = {
        n: sorted(rng.choices(range(-50_000, 50_000), k=n)) for n in (1, 2, 20, 3001)
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = create_local_dataframe(
        scattered, pairs, schemas.record(key=schemas.INT, value=schemas.LONG)
    )
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    assert_rows_equal(
        nearest_rank_percentiles(
            build_histogram(df, ["key"], "value"), "key", "value", percentiles
        ),
        [
            (n, n, *[groups[n][(p * n - 1) // 100] for p in percentiles.values()])
            for n in groups
        ],
    )


@pytest.mark.parametrize(("limit", "broadcasts"), [(3, True), (2, False)])
def test_prefilter_broadcasts_keys_only_within_limit(
    scattered, capsys, limit, broadcasts
):
    keys_df = create_local_dataframe(
        scattered, [(4,), (4,), (70,)], schemas.record(id=schemas.LONG)
    )
    filtered_df = prefilter_by_keys(
        scattered.range(10), keys_df, ["id"], 3, broadcast_limit=limit
    )
    assert ("Broadcast" in get_query_plan(filtered_df, capsys)) == broadcasts
    assert_rows_equal(filtered_df, [(4,)])


def test_read_images_pushes_down_key_range_without_shuffling_lake(
    spark, folders, capsys
):
    lake_df = Tables(spark, folders["generated"]).lake_objects
    requested_df = create_local_dataframe(spark, lake_df.take(3), schemas.LAKE_OBJECTS)
    plan = get_query_plan(read_images(requested_df, lake_df), capsys)
    assert "GreaterThanOrEqual(s3_key" in plan and "hashpartitioning" not in plan


def test_camera_filter_is_pushed_down_to_scan(spark, folders, capsys):
    plan = get_query_plan(
        reports.camera_dashboard(spark, folders["generated"], "c1"), capsys
    )
    assert plan.count("EqualTo(camera_id,c1)") >= 4


def test_vehicle_summary_prunes_unused_fact_columns(spark, folders, capsys):
    plan = get_query_plan(reports.vehicle_summary(spark, folders["generated"]), capsys)
    assert "struct<camera_id:string,vehicle_type_id:bigint,vehicle_count:int>" in plan


def test_daily_rankings_apply_window_group_limit_before_shuffle(spark, folders, capsys):
    plan = get_query_plan(
        trends.most_congested_cameras(spark, folders["generated"]), capsys
    )
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize("module", [reports, trends], ids=["reports", "trends"])
def test_report_plans_avoid_python_udfs_broadcasts_and_cross_joins(
    scattered, folders, capsys, module
):
    queries_with_writes = {"refresh_dashboard", "warehouse_report", "frame_drilldown"}
    for name, query in named_queries().items():
        if query.__module__ == module.__name__ and name not in queries_with_writes:
            plan = get_query_plan(query(scattered, folders["generated"]), capsys)
            forbidden_operators = (
                "Python",
                "Arrow",
                "Pandas",
                "Cartesian",
                "Broadcast",
            )
            assert not [
                operator for operator in forbidden_operators if operator in plan
            ], name

"""Test the physical plan properties and skew handling that the jobs need to scale."""

import re

import pytest
from pyspark.sql import functions as F

from eventlens.functions.times import HOUR, MINUTE, SECOND
from eventlens.operators import bursts, graphs
from eventlens.operators.combine import join_skewed_lookup, salted_join
from eventlens.operators.hot_keys import HotKeys
from eventlens.operators.sliding import SlidingWindow
from eventlens.operators.timeline import with_neighbours
from eventlens.plans import catalog
from tests.support import to_epoch_seconds, rows


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    [
        "ad_purchase_attribution",
        "channel_counts_batch",
        "hot_items_by_viewers",
        "next_viewed_items",
        "password_spraying",
        "pay_channel_health",
        "payment_interval_match_batch",
        "request_floods",
        "unmatched_records_explained",
    ],
)
def test_plan_avoids_nested_loops_python_udfs_and_single_partition(
    spark, awkward_dir, capsys, name
):
    plan = get_query_plan(catalog.queries()[name](spark, awkward_dir), capsys)
    assert not re.search(
        "NestedLoop|Cartesian|SinglePartition|Python|InPandas|InArrow|collect_list",
        plan,
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir, capsys):
    plan = get_query_plan(
        catalog.queries()["trending_items"](spark, awkward_dir), capsys
    )
    assert re.search(r"PushedFilters: .*EqualTo\(behavior,pv\)", plan)
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:timestamp>" in plan
    assert "row_number(), 10, Partial" in plan


def test_each_line_is_split_once(spark, awkward_dir, capsys):
    assert (
        get_query_plan(
            catalog.queries()["hot_pages"](spark, awkward_dir), capsys
        ).count("split(line")
        == 1
    )


@pytest.mark.parametrize("seconds_apart", [0, 3])
def test_with_neighbours_distributes_hot_key_across_partitions(spark, seconds_apart):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    ts = F.timestamp_seconds(F.col("id") * seconds_apart + to_epoch_seconds(0))
    skewed_events = session.range(200_000).select(
        (F.col("id") * 10_000).alias("seq"), F.lit(1).alias("key"), ts.alias("ts")
    )
    result = with_neighbours(skewed_events, ["key"], ["seq"], MINUTE, previous=-1)
    row_counts = [
        row_count
        for _, row_count in result.groupBy(F.spark_partition_id())
        .agg(F.count("previous"))
        .collect()
    ]
    assert sum(row_counts) == 199_999 and max(row_counts) < 50_000


@pytest.mark.parametrize(
    ("arm", "length"),
    [(bursts.DeadlinePolicy.FIRST, 3), (bursts.DeadlinePolicy.REPEAT, None)],
)
def test_burst_detector_distributes_multi_day_attack_across_partitions(
    spark, monkeypatch, arm, length
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)
    original_per_group = bursts._per_group
    max_partition_sizes = []

    def per_group_spy(df, group_cols, *args):
        partition_sizes = (
            df.repartition(*group_cols).groupBy(F.spark_partition_id()).count()
        )
        max_partition_sizes.append(partition_sizes.agg(F.max("count")).first()[0])
        return original_per_group(df, group_cols, *args)

    monkeypatch.setattr(bursts, "_per_group", per_group_spy)
    seconds = 3 * 86_400
    columns = {
        "key": F.lit(1),
        "ts": F.timestamp_seconds(F.col("seq") + to_epoch_seconds(1)),
        "failed": F.lit(True),
    }
    result = bursts.BurstDetector(("key",), 2 * SECOND, 1, arm).find(
        session.range(seconds).toDF("seq").withColumns(columns)
    )
    failure_count, alert_count = result.agg(F.sum("failures"), F.count("*")).first()
    assert failure_count == seconds and (
        length is None or alert_count == seconds // length
    )
    assert (
        len(max_partition_sizes) == 3
        and max(max_partition_sizes) < seconds / 5
        and max_partition_sizes[1] < seconds / 50
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    events = session.range(200_000, numPartitions=8).withColumn(
        "key", F.greatest(F.col("id") % 1000, F.lit(800))
    )
    joined = join_skewed_lookup(
        events, events.groupBy("key").agg(F.min("id").alias("first")), ["key"]
    )
    result = joined.groupBy("key").agg(F.max(F.col("id") - F.col("first")))
    assert len(result.collect()) == 200
    assert "skew=true" in get_query_plan(result, capsys)


def test_salted_join_distributes_hot_key_without_aqe(plain_joins):
    events = plain_joins.range(80_000).withColumn(
        "key", F.greatest(F.col("id") % 1000, F.lit(800))
    )
    joined = salted_join(
        events,
        plain_joins.range(999).selectExpr("id AS key", "id AS found"),
        ["key"],
        "id",
        "left",
    )
    partition_stats = joined.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count_if(F.col("found") == F.col("key"))
    )
    _, row_counts, match_counts = zip(*partition_stats.collect())
    assert (sum(row_counts), sum(match_counts)) == (80_000, 79_920) and max(
        row_counts
    ) < 15_000


@pytest.fixture
def plain_joins(spark):
    """Return a session with automatic broadcast joins and AQE (including skew join handling) disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def count_rows_per_partition(df) -> list[int]:
    return [
        row_count
        for _, row_count in df.groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_key_join_matches_standard_join(plain_joins, how):
    join_key = F.nullif(F.greatest(F.col("id") % 1000, F.lit(800)), F.lit(900))
    events = plain_joins.range(80_000).withColumn("key", join_key)
    lookup = plain_joins.range(999).selectExpr("id AS key", "-id AS found")
    joined = HotKeys(events, "key").join(events, lookup, "id", how)
    assert (
        rows(joined) == rows(events.join(lookup, "key", how))
        and max(count_rows_per_partition(joined)) < 20_000
    )


@pytest.mark.parametrize("algorithm", ["distances", "dense_core", "page_rank"])
def test_graph_algorithms_distribute_hub_edges_across_partitions(
    plain_joins, monkeypatch, algorithm
):
    original_join = HotKeys.join
    partition_sizes_by_join = []

    def join_spy(*args, **kwargs):
        joined = original_join(*args, **kwargs)
        partition_sizes_by_join.append(count_rows_per_partition(joined))
        return joined

    monkeypatch.setattr(HotKeys, "join", join_spy)
    num_spokes = 40_000
    star_edges = plain_joins.range(1, num_spokes + 1).selectExpr(
        "id AS spoke", "0L AS hub"
    )
    if algorithm == "distances":
        result = graphs.distances(
            star_edges.toDF("member", "group"), plain_joins.range(1, 2).toDF("member")
        )
    elif algorithm == "dense_core":
        result = graphs.dense_core(star_edges, spoke=1, hub=2)
    else:
        edges_to_dangling_nodes = star_edges.toDF("target", "source").withColumn(
            "weight", F.lit(1)
        )
        result = graphs.page_rank(edges_to_dangling_nodes, 1, 0.85).where("node > 0")
    assert result.count() == num_spokes
    large_join_sizes = [
        sizes for sizes in partition_sizes_by_join if sum(sizes) >= num_spokes
    ]
    assert large_join_sizes and all(
        max(sizes) < sum(sizes) / 4 for sizes in large_join_sizes
    )


def test_sliding_counts_do_not_expand_rows_per_window(spark, capsys):
    windows = SlidingWindow(HOUR, MINUTE)
    events = spark.range(10).select(F.timestamp_seconds("id").alias("ts"))
    assert "Expand" not in get_query_plan(
        windows.totals(windows.spans(events, []), []), capsys
    )

"""Tests that approximate jobs match exact results within their documented error bounds."""

from collections import defaultdict

from pyspark.sql import functions as F

from eventlens.operators.bitmaps import filter_definitely_absent, build_bloom_filter
from eventlens.plans.definitions import load_sql_definition
from eventlens.plans.items.queries import heavy_hitter_items
from eventlens.plans.items.reports import heavy_hitters
from eventlens.plans.orders.queries import pay_wait_quantiles_approx
from eventlens.plans.traffic import queries, summaries
from tests.support import START, rows, fetch_sql_rows

PAGE_VIEWS_SQL = "(FROM behavior_events WHERE behavior = 'pv' AND ts IS NOT NULL)"


def is_close(estimate: int, truth: int) -> bool:
    return abs(estimate - truth) <= max(3, 0.05 * truth)


def generate_page_views(spark, num_rows: int, **columns):
    return spark.range(num_rows).withColumns(
        {"behavior": F.lit("pv"), "ts": F.lit(START), **columns}
    )


def test_hourly_visitor_estimates_are_within_tolerance(spark, any_dir):
    exact = fetch_sql_rows(
        any_dir,
        f"""SELECT date_trunc('hour', ts), count(*), count(DISTINCT user_id)
            FROM {PAGE_VIEWS_SQL} WHERE user_id IS NOT NULL GROUP BY 1""",
    )
    for actual, expected in zip(
        rows(queries.unique_visitors_approx_stream(spark, any_dir)), exact, strict=True
    ):
        assert actual[:2] == expected[:2] and is_close(actual[2], expected[2])


def test_category_reach_is_within_tolerance(spark, any_dir):
    exact = fetch_sql_rows(
        any_dir,
        f"""WITH seen AS (SELECT DISTINCT category_id, ts::DATE AS day, user_id FROM {PAGE_VIEWS_SQL} WHERE user_id IS NOT NULL)
            SELECT category_id, days.day, count(*) FILTER (seen.day = days.day), count(DISTINCT user_id)
            FROM (SELECT DISTINCT category_id, day FROM seen) AS days JOIN seen USING (category_id)
            WHERE days.day - seen.day BETWEEN 0 AND 2 GROUP BY ALL""",
    )
    for actual, expected in zip(
        rows(queries.category_reach_summaries(spark, any_dir)), exact, strict=True
    ):
        assert actual[:2] == expected[:2] and all(
            map(is_close, actual[2:], expected[2:])
        )


def test_million_visitor_sketch_is_compact_and_accurate(spark):
    sketches = summaries.category_sketches(
        generate_page_views(spark, 10**6, user_id=F.col("id"), category_id=F.lit(1))
    )
    assert len(sketches.first().sketch) < 17_000
    assert is_close(summaries.category_reach(sketches).first().day_reach, 10**6)


def test_heavy_hitters_are_within_tolerance(spark, any_dir):
    exact = fetch_sql_rows(
        any_dir,
        f"""SELECT ts::DATE AS day, item_id, count(*), sum(count(*)) OVER (PARTITION BY day)::BIGINT
            FROM {PAGE_VIEWS_SQL} WHERE item_id IS NOT NULL GROUP BY day, item_id""",
    )
    estimates = {row[:2]: row[2:] for row in rows(heavy_hitter_items(spark, any_dir))}
    for day, item, count, total in exact:
        if (day, item) in estimates:
            estimate, day_views = estimates.pop((day, item))
            assert (
                day_views == total
                and count >= 0.004 * total
                and abs(estimate - count) <= 0.001 * total
            )
        else:
            assert count < 0.005 * total
    assert not estimates


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 10_000
    item = F.when(bucket < 50, -1).when(bucket < 89, -2).otherwise(F.col("id"))
    [(item_id, estimate)] = rows(
        heavy_hitters(generate_page_views(spark, 10**6, item_id=item)),
        "item_id",
        "cnt_estimate",
    )
    assert item_id == -1 and abs(estimate - 5000) <= 1000


def test_new_visitors_are_within_tolerance(spark, data_root):
    data_dir = data_root / "sf0.01"
    behavior_sql = load_sql_definition("valid_behavior")
    new_visitors_sql = f"SELECT user_id, min(ts) FROM ({behavior_sql}) ANTI JOIN behavior_events USING (user_id) GROUP BY 1"
    exact = fetch_sql_rows(data_dir, new_visitors_sql)
    actual = rows(queries.new_visitors_filter(spark, data_dir))
    assert set(actual) <= set(exact) and len(exact) - 3 <= len(actual) == len(
        set(actual)
    )


def test_bloom_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, tmp_path
):
    members = spark.range(-500_000, 500_000)
    members.write.parquet(f"{tmp_path}/exact")
    build_bloom_filter(members, "id").write.parquet(f"{tmp_path}/filter")
    exact_bytes, bloom_bytes = (
        sum(f.stat().st_size for f in tmp_path.glob(f"{name}/*.parquet"))
        for name in ("exact", "filter")
    )
    assert bloom_bytes < 0.4 * exact_bytes

    bloom = spark.read.parquet(f"{tmp_path}/filter")
    assert filter_definitely_absent(members, "id", bloom).isEmpty()
    assert (
        filter_definitely_absent(spark.range(500_000, 600_000), "id", bloom).count()
        > 99_500
    )


def test_pay_wait_quantiles_are_within_rank_tolerance(spark, any_dir):
    waits = defaultdict(list)
    for day, wait in fetch_sql_rows(
        any_dir,
        """SELECT created::DATE, (epoch_us(min(ts)) - epoch_us(created)) // 1000000
           FROM (SELECT order_id, min(ts) AS created FROM order_events WHERE event_type = 'create' GROUP BY 1)
           JOIN order_events USING (order_id) WHERE event_type = 'pay' AND ts >= created GROUP BY order_id, created""",
    ):
        waits[day].append(wait)
    result = rows(pay_wait_quantiles_approx(spark, any_dir))
    assert [row[:3] for row in result] == [
        (day, pct, len(waits[day])) for day in waits for pct in (50, 90, 99)
    ]
    for day, pct, count, wait in result:
        ranks = [rank for rank, value in enumerate(waits[day], 1) if value == wait]
        assert min(abs(rank - pct * count / 100) for rank in ranks) <= 0.005 * count + 1

"""Tests for shuffle volume and edge-case handling in item rankings. All page views are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from eventlens.functions.times import MICROSECOND, SECOND, interval
from eventlens.operators.hot_keys import split_hot_keys
from eventlens.operators.ranking import top
from eventlens.operators.sliding import SlidingWindow
from eventlens.plans.items import reports
from eventlens.sources.feeds import BEHAVIOR_EVENTS
from tests.support import at, make_df, add_sequence_numbers, rows, rows_moved

INVALID_VIEW_EVENTS = [
    (None, 9, 1, "pv", at(1)),
    (1, None, 1, "pv", at(1)),
    (1, 9, 1, "pv", None),
    (1, 9, 1, None, at(1)),
    (1, 9, 1, "", at(1)),
    (1, 9, 1, "cart", at(1)),
]


def behavior(spark, views: list[tuple]):
    """Build page view events from ``(user, item, seconds)`` tuples, plus rows that reports should ignore."""
    view_events = [
        (user, item, None, "pv", at(seconds)) for user, item, seconds in views
    ]
    return make_df(
        spark,
        BEHAVIOR_EVENTS.schema,
        add_sequence_numbers(INVALID_VIEW_EVENTS + view_events),
    )


def generate_page_views(
    spark, num_rows: int, user_expr: str, item_expr: str, seconds_expr: str
):
    """Generate page views from SQL expressions over the row ``id``."""
    columns = (
        f"{user_expr} AS user_id",
        f"{item_expr} AS item_id",
        f"timestamp_seconds({seconds_expr}) AS ts",
    )
    return spark.range(num_rows, numPartitions=4).selectExpr(
        "id AS seq", "'pv' AS behavior", *columns
    )


def test_split_hot_keys_isolates_hot_keys_without_losing_rows(spark):
    events = generate_page_views(
        spark, 10_000, "if(id % 5 = 0, -1, id div 10)", "1", "id"
    )
    regular_df, hot_df = split_hot_keys(events, "user_id")
    assert rows(hot_df) == rows(events.filter("user_id = -1"))
    assert rows(regular_df) == rows(events.filter("user_id != -1"))


def test_next_items_shuffles_each_regular_view_and_transition_once(spark):
    events = generate_page_views(
        spark, 40_000, "id div 20", "pmod(xxhash64(id), 200)", "id"
    )
    with rows_moved(spark) as metrics:
        assert len(rows(reports.next_viewed_items(events))) == 200 * 5
    assert metrics["shuffled"] < 2.5 * 40_000


def test_next_items_handles_crawler_as_hot_key(spark, monkeypatch):
    with_neighbours = reports.with_neighbours
    crawler_row_counts = {}

    def spy_with_neighbours(views_df, *args, hot_keys, **offsets):
        crawler_row_counts[hot_keys] = views_df.filter("user_id = -1").count()
        return with_neighbours(views_df, *args, hot_keys=hot_keys, **offsets)

    monkeypatch.setattr(reports, "with_neighbours", spy_with_neighbours)
    reports.next_viewed_items(
        generate_page_views(spark, 10_000, "if(id % 5 = 0, -1, id div 10)", "id", "id")
    )
    assert crawler_row_counts == {False: 0, True: 2000}


@pytest.mark.parametrize("crawled", [3, 5000])
def test_next_items_counts_distinct_users_with_or_without_skew(spark, crawled):
    repeats = [
        (1, 1, 0),
        (1, 1, 0),
        (1, 2, 2),
        (1, 1, 3),
        (1, 2, 4),
        (1, 1, 90_000),
        (1, 2, 90_001),
    ]
    ties_and_gaps = [(2, 3, 0), (2, 1, 0), (2, 2, 0), (2, 3, 1800), (2, 4, 3600.000001)]
    crawler_views = [(3, 1 + step % 2, 10 * step) for step in range(crawled)]
    result = reports.next_viewed_items(
        behavior(spark, repeats + ties_and_gaps + crawler_views)
    )
    assert rows(result) == [(1, 1, 2, 3), (2, 1, 1, 2), (2, 2, 3, 1), (3, 1, 1, 1)]


def test_extreme_timestamp_gap_yields_no_transition(spark):
    events = generate_page_views(
        spark, 1000, "id div 2", "id % 2", "(id % 2 * 2 - 1) * 9000000000000"
    )
    assert rows(reports.next_viewed_items(events)) == []


@pytest.mark.parametrize(
    "report", [reports.next_viewed_items, reports.hot_items_by_viewers]
)
def test_ranking_is_empty_without_valid_views(spark, report):
    assert rows(report(behavior(spark, []))) == []


def test_long_tail_items_are_shuffled_only_for_counting(spark):
    events = generate_page_views(
        spark, 40_000, "id", "if(id % 100 < 3, id % 100, 100 + id)", "id / 2"
    )
    with rows_moved(spark) as metrics:
        assert set(rows(reports.hot_items_by_viewers(events), "item_id")) == {
            (0,),
            (1,),
            (2,),
        }
    assert metrics["shuffled"] < 2.5 * 40_000


@pytest.mark.parametrize(
    ("size", "slide", "unit", "n"),
    [
        (60, 5, SECOND, 3),
        (60, 60, SECOND, 1),
        (50, 15, SECOND, 2),
        (7, 1, MICROSECOND, 2),
    ],
)
def test_viewer_rankings_match_native_windows_as_top_items_and_traffic_change(
    spark, size, slide, unit, n
):
    rng = random.Random(size)
    windows = SlidingWindow(size * unit, slide * unit)
    records = [
        (
            rng.randrange(60),
            step // 5 + int(rng.paretovariate(0.7)),
            1,
            "pv",
            at(0) + tick * unit,
        )
        for step in range(120)
        for tick in rng.choices(
            range(step * size // 4, (step + 1) * size // 4),
            k=rng.choice([0, 5, 60, 200]),
        )
    ]
    events = make_df(spark, BEHAVIOR_EVENTS.schema, add_sequence_numbers(records))
    counts = events.groupBy(
        F.window("ts", interval(windows.size), interval(windows.slide)), "item_id"
    ).agg(F.count_distinct("user_id").alias("viewers"))
    top_items = top(counts, ["window"], [F.desc("viewers"), "item_id"], n)
    expected = rows(top_items, "window.end", "rank", "item_id", "viewers")
    assert rows(reports.hot_items_by_viewers(events, windows, n)) == expected
    assert windows.without_long_tail(events, "item_id", "user_id", n).count() < len(
        records
    )


def test_item_can_win_tiebreak_without_ranking_first_in_any_half_hour(spark):
    steady_views = [
        (user, 2, seconds) for user in range(6) for seconds in range(-3600, 9000, 600)
    ]
    sparse_views = [
        (user, 1, seconds)
        for user, seconds in enumerate([1700, 1700, 2000, 2000, 3700, 3700])
    ]
    result = reports.hot_items_by_viewers(
        behavior(spark, steady_views + sparse_views), n=1
    )
    assert rows(result.filter("item_id = 1")) == [
        (at(end), 1, 1, 6) for end in range(3900, 5101, 300)
    ]


def test_single_viewer_items_rank_in_low_traffic_and_repeat_views_are_deduplicated(
    spark,
):
    popular_views = [(user, 7, 0) for user in range(20)] * 2
    repeat_views = [(1, 6, 0)] * 50
    result = reports.hot_items_by_viewers(
        behavior(spark, [*popular_views, *repeat_views, (1, 5, 0), (2, 4, 299)])
    )
    top_items = [(1, 7, 20), (2, 4, 1), (3, 5, 1)]
    assert rows(result) == [
        (at(end), *top_item) for end in range(300, 3601, 300) for top_item in top_items
    ]

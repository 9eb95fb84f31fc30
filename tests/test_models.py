"""The learned jobs, judged on data that they did not learn from."""

import json
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventlens.functions.times import DAY, HOUR
from eventlens.plans.items import recommendations
from eventlens.plans.items.queries import item_recommendations
from eventlens.plans.risk import scores
from eventlens.plans.risk.queries import click_fraud_scores
from eventlens.plans.shoppers import propensity, segments
from eventlens.plans.shoppers.queries import purchase_propensity, visitor_segments
from eventlens.plans.traffic import forecast
from eventlens.plans.traffic.queries import category_traffic_forecast
from eventlens.sources.feeds import AD_CLICKS, BEHAVIOR_EVENTS, LOGIN_EVENTS
from tests.support import (
    at,
    connect_duckdb,
    make_df,
    add_sequence_numbers,
    rows,
    fetch_sql_rows,
)

CUTOFF = "TIMESTAMP '2024-03-10'"
USER_ITEM_PAIRS_SQL = "SELECT DISTINCT user_id, item_id FROM behavior_events WHERE user_id IS NOT NULL AND item_id IS NOT NULL"


@pytest.fixture
def data_dir(data_root) -> Path:
    return data_root / "sf0.01"


def roc_area(score: list[float], positive: list[bool]) -> float:
    hits = np.array(positive)
    return (pd.Series(score).rank()[hits].mean() - (hits.sum() + 1) / 2) / (~hits).sum()


def read_quality_metrics(model_dir: Path) -> dict:
    return json.loads(
        "".join(part.read_text() for part in model_dir.glob("quality/edition-1/*.json"))
    )


def test_every_user_gets_ten_untried_items_or_all_that_are_left(spark, any_dir):
    tried = defaultdict(set)
    offered = defaultdict(list)
    for user, item in fetch_sql_rows(
        any_dir, f"{USER_ITEM_PAIRS_SQL} AND ts < {CUTOFF}"
    ):
        tried[user].add(item)
    for user, *offer in rows(item_recommendations(spark, any_dir)):
        offered[user].append(offer)
    items = set().union(*tried.values())
    assert set(offered) <= set(tried)
    for user, own in tried.items():
        ranks, picks, chances = zip(*offered[user]) if offered[user] else ((), (), ())
        assert ranks == tuple(range(1, min(10, len(items - own)) + 1))
        assert len(set(picks) & (items - own)) == len(picks)
        assert list(chances) == sorted(chances, reverse=True)


def test_recommendations_beat_the_most_popular_items(spark, data_dir):
    later = set(fetch_sql_rows(data_dir, f"{USER_ITEM_PAIRS_SQL} AND ts >= {CUTOFF}"))
    popular = fetch_sql_rows(
        data_dir,
        f"""WITH tried AS ({USER_ITEM_PAIRS_SQL} AND ts < {CUTOFF})
            SELECT user_id, item_id
            FROM (FROM (SELECT DISTINCT user_id FROM tried), (SELECT item_id, count(*) AS n FROM tried GROUP BY 1))
            ANTI JOIN tried USING (user_id, item_id)
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, item_id) <= 10""",
    )
    recommended = rows(item_recommendations(spark, data_dir), "user_id", "item_id")
    assert len(later.intersection(recommended)) > 2 * len(later.intersection(popular))


def test_recommendations_are_the_top_ten_of_the_saved_model(spark, data_dir, tmp_path):
    recommended = rows(item_recommendations(spark, data_dir, str(tmp_path)))
    expected = fetch_sql_rows(
        data_dir,
        f"""SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS n, item_id, score
            FROM (SELECT user_id, item_id, sum(weight * if(shelf = category, category_share, shop_share)) AS score
                  FROM '{tmp_path}/*/tastes/*.parquet' JOIN '{tmp_path}/*/shelves/*.parquet' USING (shelf) GROUP BY ALL)
            ANTI JOIN '{tmp_path}/*/tried/*.parquet' USING (user_id, item_id) QUALIFY n <= 10""",
    )
    assert recommended == expected


def test_a_long_history_widens_the_search_only_if_it_covers_the_popular_items(
    spark, tmp_path, monkeypatch
):
    histories = {
        1: range(100, 600),
        2: range(70),
        3: range(60),
        4: range(54),
        5: range(100),
        6: range(100),
    }
    views = [
        (user, item, 1, "pv", at(0))
        for user, items in histories.items()
        for item in items
    ]
    recommendations.fit(
        make_df(spark, BEHAVIOR_EVENTS.schema, add_sequence_numbers(views)),
        str(tmp_path),
    )
    salted_join = recommendations.salted_join
    offers = []

    def noted(*arguments, **options):
        offers.append(salted_join(*arguments, **options))
        return offers[-1]

    monkeypatch.setattr(recommendations, "salted_join", noted)
    recommended = rows(
        recommendations.recommend(spark, str(tmp_path)), "user_id", "rank", "item_id"
    )
    new = {
        user: [item for item in range(600) if item not in items][:10]
        for user, items in histories.items()
    }
    assert recommended == [
        (user, *pick) for user, items in new.items() for pick in enumerate(items, 1)
    ]
    assert sum(part.where("user_id = 1").count() for part in offers) <= 32


@pytest.mark.parametrize(
    "query",
    [
        item_recommendations,
        purchase_propensity,
        visitor_segments,
        click_fraud_scores,
        category_traffic_forecast,
    ],
)
def test_a_model_can_be_retrained_into_its_folder(
    spark, awkward_dir, tmp_path, side_by_side, request, query
):
    def check(query) -> None:
        folder = tmp_path / query.__name__
        assert (
            query(spark, awkward_dir, str(folder)).count()
            == query(spark, awkward_dir, str(folder)).count()
        )
        assert list(folder.rglob("edition-2"))

    side_by_side(request, check)


def test_the_forecast_uses_all_of_sixty_days_and_trusts_recent_ones_more(spark):
    def predicted(views_by_age: dict[int, int]) -> float:
        views = [
            (1, 1, 1, "pv", at(0) - age * DAY + HOUR)
            for age, count in views_by_age.items()
            for _ in range(count)
        ]
        hourly = forecast.hourly_views(
            make_df(spark, BEHAVIOR_EVENTS.schema, add_sequence_numbers(views)), at(0)
        )
        return dict(rows(forecast.next_day(hourly, at(0)), "hour", "forecast_pv"))[1]

    assert predicted(dict.fromkeys(range(30, 61), 20)) == pytest.approx(20)
    assert 25 < predicted({age: 30 if age <= 20 else 20 for age in range(1, 61)}) < 30


def test_propensity_is_calibrated_on_sixty_days(spark, tmp_path):
    user = F.col("id") % 1000
    day = F.floor(F.col("id") / 1000)
    buys = F.pmod(F.xxhash64("id"), F.lit(100)) < F.when(user < 500, 60).otherwise(10)
    ts = F.timestamp_seconds(int(at(0).timestamp()) - 86_400 * day - 1)
    behavior = spark.range(60_000).select(user, F.when(buys, "buy").otherwise("pv"), ts)
    activity = propensity.daily_activity(
        behavior.toDF("user_id", "behavior", "ts"), at(0)
    )
    propensity.fit(activity, str(tmp_path), labelled_days=30)
    means = (
        propensity.score(activity, str(tmp_path))
        .groupBy(F.col("user_id") < 500)
        .avg("probability")
    )
    assert dict(rows(means)) == pytest.approx({True: 0.6, False: 0.1}, abs=0.02)


def test_a_crawler_is_offered_the_few_items_it_missed(spark, tmp_path):
    events = [(1, item, item % 3 or None, "pv", at(0)) for item in range(100)]
    events += [(2, item, 1, "pv", at(0)) for item in (*range(90), 100, 101)]
    recommendations.fit(
        make_df(spark, BEHAVIOR_EVENTS.schema, add_sequence_numbers(events)),
        str(tmp_path),
    )
    offered = rows(
        recommendations.recommend(spark, str(tmp_path)), "user_id", "item_id"
    )
    assert offered == [(1, 100), (1, 101), *((2, item) for item in range(90, 100))]


def test_purchase_propensity_ranks_and_is_calibrated(spark, data_dir, tmp_path):
    truth = fetch_sql_rows(
        data_dir,
        f"""SELECT user_id, count(*) FILTER (behavior = 'buy' AND ts::DATE = {CUTOFF}) > 0 FROM behavior_events
            WHERE user_id IS NOT NULL GROUP BY 1 HAVING min(ts) < {CUTOFF}""",
    )
    users, chances = zip(*rows(purchase_propensity(spark, data_dir, str(tmp_path))))
    known, bought = zip(*truth)
    assert users == known
    assert roc_area(chances, bought) >= 0.8
    assert 0.5 < np.mean(chances) / np.mean(bought) < 2
    assert read_quality_metrics(tmp_path)["roc_area"] == pytest.approx(
        roc_area(chances, bought), abs=1e-3
    )


def test_forecast_beats_both_baselines(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.1"
    hourly = """SELECT category_id, date_trunc('hour', ts), count(*)
                FROM behavior_events WHERE behavior = 'pv' GROUP BY ALL"""
    actual = {row[:2]: row[2] for row in fetch_sql_rows(data_dir, hourly)}
    predicted = rows(category_traffic_forecast(spark, data_dir, str(tmp_path)))
    quality = read_quality_metrics(tmp_path)
    assert len(predicted) == 24 * len(
        {category for category, _ in actual if category is not None}
    )
    assert quality["forecast_error"] == pytest.approx(
        sum(abs(row[2] - actual.get(row[:2], 0)) for row in predicted)
    )
    assert quality["forecast_error"] < 0.9 * min(
        quality["day_before_error"], quality["hourly_mean_error"]
    )


@pytest.mark.parametrize(
    "query", [item_recommendations, purchase_propensity, category_traffic_forecast]
)
def test_nothing_from_the_cutoff_on_reaches_a_model(
    spark, awkward_dir, tmp_path, query
):
    with connect_duckdb(awkward_dir) as connection:
        connection.sql(f"FROM behavior_events WHERE ts < {CUTOFF}").write_parquet(
            f"{tmp_path}/behavior_events.parquet"
        )
    blind = rows(query(spark, tmp_path))
    assert blind and all(0 <= row[-1] < np.inf for row in blind)
    assert rows(query(spark, awkward_dir)) == [
        (*row[:-1], pytest.approx(row[-1], abs=1e-6)) for row in blind
    ]


def test_segments_are_tight_and_reusable(spark, data_dir, tmp_path):
    result = visitor_segments(spark, data_dir, str(tmp_path))
    table = np.array(rows(result))
    points = np.log1p(table[:, 1:5])
    segment = table[:, 5]
    means = np.array([points[segment == number].mean(axis=0) for number in range(4)])
    distances = ((points[:, None] - means) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segment).mean() >= 0.95
    assert ((points - means[segment]) ** 2).sum() <= 0.45 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert rows(segments.assign(result.drop("segment"), str(tmp_path))) == rows(result)


def test_segments_report_each_users_counts(spark, any_dir):
    counts = ", ".join(
        f"count(*) FILTER (behavior = '{kind}')"
        for kind in ("pv", "cart", "fav", "buy")
    )
    expected = fetch_sql_rows(
        any_dir,
        f"SELECT user_id, {counts} FROM behavior_events WHERE user_id IS NOT NULL GROUP BY 1",
    )
    assert rows(visitor_segments(spark, any_dir).drop("segment")) == expected


def test_users_who_are_all_alike_form_one_segment(spark, tmp_path):
    alike = make_df(
        spark,
        BEHAVIOR_EVENTS.schema,
        add_sequence_numbers((user, 1, 1, "pv", None) for user in (1, 2)),
    )
    alike.write.parquet(f"{tmp_path}/behavior_events.parquet")
    assert rows(visitor_segments(spark, tmp_path)) == [
        (1, 1, 0, 0, 0, 0),
        (2, 1, 0, 0, 0, 0),
    ]


def test_every_clicker_gets_a_fraud_score(spark, awkward_dir):
    scored = rows(click_fraud_scores(spark, awkward_dir), "user_id", "fraud_score")
    clickers = fetch_sql_rows(
        awkward_dir, "SELECT DISTINCT user_id FROM ad_clicks WHERE user_id IS NOT NULL"
    )
    assert [row[:1] for row in scored] == clickers
    assert all(0 <= score < np.inf for _, score in scored)


def test_fraud_under_the_cap_scores_above_nearly_all_real_users(
    spark, data_dir, tmp_path
):
    usual = [
        score
        for (score,) in rows(
            click_fraud_scores(spark, data_dir, str(tmp_path)), "fraud_score"
        )
    ]
    # Made-up fraudsters whom the model has never seen: a metronome, a quick finger and a proxy network.
    chance = random.Random(3)
    clicks = [(-1, n % 20, "north", "port", at(900 * n)) for n in range(60)]
    clicks += [(-2, 1, "north", "port", at(chance.randrange(900))) for _ in range(80)]
    clicks += [
        (-3, n % 25, f"province {n % 9}", "port", at(chance.randrange(9000)))
        for n in range(50)
    ]
    nothing = (
        make_df(spark, table.schema, []) for table in (BEHAVIOR_EVENTS, LOGIN_EVENTS)
    )
    planted = scores.signals(
        make_df(spark, AD_CLICKS.schema, add_sequence_numbers(clicks)), *nothing
    )
    for over_cap, score in rows(
        scores.score(planted, str(tmp_path)), "over_cap", "fraud_score"
    ):
        assert not over_cap and score > np.percentile(usual, 95)

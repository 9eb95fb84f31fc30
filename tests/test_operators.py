"""Tests that compare operators with brute-force implementations on dense random data with non-default settings."""

import random
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from eventlens.functions.times import HOUR, MICROSECOND, MINUTE, SECOND, ZERO, interval
from eventlens.operators import matching, timeline
from eventlens.operators.bursts import DeadlinePolicy, BurstDetector
from eventlens.operators.caps import RateLimit
from eventlens.operators.ranking import top
from eventlens.operators.running import with_prior_max_event_time
from eventlens.operators.sliding import SlidingWindow
from eventlens.scratch import materialize
from tests import brute_force
from tests.support import at, to_epoch_seconds, make_df, rows

KEYED_SCHEMA = "seq bigint, key string, ts timestamp"


def random_rows(count: int, gaps: list[float], *columns: list) -> list[tuple]:
    """Generate ``(seq, key, ts, *columns)`` rows with one hot key and ``seq`` independent of event time."""
    rng = random.Random(count)
    seqs = rng.sample(range(-(2**25), 2**25), count)
    times = accumulate(rng.choices(gaps, k=count), initial=-90)
    return [
        (seq, rng.choice("aaaabc"), at(t), *map(rng.choice, columns))
        for seq, t in zip(seqs, times)
    ]


@pytest.mark.parametrize(("size", "slide"), [(60, 5), (60, 60), (50, 15), (7, 2)])
def test_sliding_windows_match_spark_builtin(spark, size, slide):
    windows = SlidingWindow(size * SECOND, slide * SECOND)
    events = make_df(
        spark,
        f"{KEYED_SCHEMA}, item bigint",
        random_rows(600, [0, 0, 0.5, 1] * 20 + [70], [1, 1, 2, *range(12)]),
    )
    counts = events.groupBy(
        F.window("ts", interval(windows.size), interval(windows.slide)), "item"
    ).agg(F.count("*").alias("cnt"), F.count_distinct("key").alias("keys"))
    top_items = top(counts, ["window"], [F.desc("cnt"), "item"], 2)
    spans = windows.spans(events, ["item"])
    distinct_spans = windows.distinct_spans(events, ["item"], "key")

    assert rows(windows.totals(spans, ["item"])) == rows(
        counts, "window.*", "item", "cnt"
    )
    assert rows(windows.totals(distinct_spans, ["item"])) == rows(
        counts, "window.*", "item", "keys"
    )
    assert rows(windows.ranking(spans, "item", 2)) == rows(
        top_items, "window.end", "rank", "item", "cnt"
    )


@pytest.mark.parametrize(("size", "slide"), [(MINUTE, HOUR), (MINUTE, ZERO)])
def test_sliding_window_rejects_invalid_slide(size, slide):
    with pytest.raises(ValueError, match="slide"):
        SlidingWindow(size, slide)


@pytest.mark.parametrize("hot_keys", [True, False])
def test_neighbours_are_found_across_timestamps_and_time_buckets(spark, hot_keys):
    records = random_rows(900, [0] * 12 + [1, 99, 100, 101])
    offsets = {"third_back": -3, "back": -1, "second_on": 2}
    events = make_df(spark, KEYED_SCHEMA, records)
    result = timeline.with_neighbours(
        events, ["key"], ["seq"], 100 * SECOND, hot_keys=hot_keys, **offsets
    )

    def get_neighbour_seq(key_events, index, offset):
        if (
            0 <= index + offset < len(key_events)
            and abs(key_events[index + offset][0] - key_events[index][0])
            <= 100 * SECOND
        ):
            return key_events[index + offset][1]

    assert rows(
        result, "seq", *(F.col(f"{name}.seq").alias(name) for name in offsets)
    ) == sorted(
        (
            seq,
            *(
                get_neighbour_seq(key_events, index, offset)
                for offset in offsets.values()
            ),
        )
        for key_events in brute_force.group_by_key(records).values()
        for index, (_, seq) in enumerate(key_events)
    )


def test_as_of_matches_and_range_totals(spark):
    records = random_rows(500, [0, 0, 1, 149, 150, 300], [True, True, False])
    events = make_df(spark, f"{KEYED_SCHEMA}, probe boolean", records)
    probes = events.filter("probe")
    candidates = events.filter("not probe").drop("probe")
    tolerance = 5 * MINUTE

    def compute_expected(lookback, lookahead, summarize):
        return sorted(
            (
                seq,
                *summarize(
                    ts,
                    [
                        (t, s)
                        for s, k, t, p in records
                        if k == key and not p and -lookback <= t - ts <= lookahead
                    ],
                ),
            )
            for seq, key, ts, is_probe in records
            if is_probe
        )

    def collect_matches(as_of_join):
        return rows(
            as_of_join(probes, candidates, ["key"], tolerance),
            "seq",
            F.col("match.seq").alias("match"),
        )

    assert collect_matches(timeline.with_next_match) == compute_expected(
        ZERO, tolerance, lambda _, in_range: min(in_range, default=[None])[-1:]
    )
    assert collect_matches(timeline.with_last_match) == compute_expected(
        tolerance, ZERO, lambda _, in_range: max(in_range, default=[None])[-1:]
    )
    totals = timeline.add_range_totals(
        probes, candidates, ["key"], tolerance, tolerance / 2
    )
    assert rows(totals, "seq", "in_range", "lag_micros") == compute_expected(
        tolerance,
        tolerance / 2,
        lambda ts, in_range: (
            len(in_range),
            sum((ts - t) // MICROSECOND for t, _ in in_range),
        ),
    )


def test_prior_max_event_time_handles_full_seq_range(spark):
    rng = random.Random(1)
    seqs = sorted(
        {
            -(2**63),
            2**63 - 1,
            *(rng.getrandbits(bits) - 99 for bits in range(1, 63) for _ in range(4)),
        }
    )
    times = [at(index + rng.randrange(20)) for index in range(len(seqs))]
    result = with_prior_max_event_time(
        make_df(spark, "seq bigint, ts timestamp", zip(seqs, times))
    )
    assert rows(result, "seq", "clock") == list(
        zip(seqs, [None, *accumulate(times, max)])
    )


@pytest.mark.parametrize(
    ("limit", "period"), [(0, 7 * SECOND), (5, MINUTE), (300, 10 * MINUTE)]
)
def test_rolling_cap(spark, limit, period):
    records = random_rows(4000, [0, 0.000001, 0.25, 0.5, 1, 1] * 300 + [59, 60, 600])
    marked = RateLimit(("key",), limit, period=period).mark(
        make_df(spark, KEYED_SCHEMA, records)
    )
    assert rows(marked, "seq", "period_start", "status") == brute_force.rolling_cap(
        records, limit, period
    )


ATTEMPTS = random_rows(
    3000, [0, 0, 0, 0.5, 100, 100, 200, 300, 400], [True, True, True, False]
)


@pytest.mark.parametrize("arm", DeadlinePolicy)
@pytest.mark.parametrize(
    ("within", "at_least"),
    [(ZERO, 2), (200 * SECOND, 1), (10 * MINUTE, 3), (2 * HOUR, 2)],
)
def test_bursts(spark, arm, within, at_least):
    alerts = BurstDetector(("key",), within, at_least, arm).find(
        make_df(spark, f"{KEYED_SCHEMA}, failed boolean", ATTEMPTS)
    )
    assert rows(alerts) == brute_force.detect_bursts(
        ATTEMPTS, within, at_least, arm is DeadlinePolicy.REPEAT
    )


@pytest.mark.parametrize("arm", DeadlinePolicy)
def test_bursts_can_be_detected_incrementally(spark, arm):
    detector = BurstDetector(("key",), 5 * MINUTE, arm=arm)
    attempts = ATTEMPTS[:120]
    alerts, pending = [], None
    batch_boundaries = [-100, 700, 800, 3600, 3700, 5001, 7200, 10**6]
    for start, stop in zip(batch_boundaries, batch_boundaries[1:]):
        batch_df = make_df(
            spark,
            f"{KEYED_SCHEMA}, failed boolean",
            [row for row in attempts if at(start) <= row[2] < at(stop)],
        )
        batch_result = materialize(
            detector.advance(batch_df, pending, until=to_epoch_seconds(stop) * 10**6)
        )
        alerts = alerts + rows(detector.alerts(batch_result))
        pending = detector.pending(batch_result)
    assert sorted(alerts) == brute_force.detect_bursts(
        attempts, 5 * MINUTE, 2, arm is DeadlinePolicy.REPEAT
    )


@pytest.mark.parametrize("arm", DeadlinePolicy)
@pytest.mark.parametrize(
    ("gaps", "successes"), [([1], 0), ([0.25, 0.5, 0.5, 1], 0), ([0, 1, 1, 1, 2, 3], 1)]
)
def test_bursts_in_attacks_spanning_many_time_buckets(spark, arm, gaps, successes):
    attempts = [
        (seq, "a", *rest)
        for seq, _, *rest in random_rows(6001, gaps, [True] * 400 + [False] * successes)
    ]
    alerts = BurstDetector(("key",), 6 * SECOND, arm=arm).find(
        make_df(spark, f"{KEYED_SCHEMA}, failed boolean", attempts)
    )
    assert rows(alerts) == brute_force.detect_bursts(
        attempts, 6 * SECOND, 2, arm is DeadlinePolicy.REPEAT
    )


def test_one_to_one_matching_handles_chains_spanning_many_hours(spark):
    alternating = [(2**40 + n, "chain", at(600 * n), (n + 1) % 2) for n in range(41)]
    records = random_rows(800, [0, 0, 1, 299, 300, 600], [0, 1]) + alternating
    waits = [ZERO, 5 * MINUTE, 2 * HOUR]
    paired = matching.match_one_to_one(
        make_df(spark, f"{KEYED_SCHEMA}, side int", records), "key", waits
    )
    assert rows(
        paired, "wait_micros", "seq", F.col("partner.seq").alias("partner")
    ) == [
        (wait // MICROSECOND, *outcome)
        for wait in waits
        for outcome in brute_force.one_to_one(records, wait)
    ]


@pytest.mark.parametrize(("lower", "upper"), [(-3, 3), (0, 0), (2, 9), (-9, -2)])
def test_interval_join(spark, lower, upper):
    left = random_rows(150, [0, 0.5, 1, 2])
    right = random_rows(151, [0, 0.5, 1, 2])
    bounds = timedelta(seconds=lower), timedelta(seconds=upper)
    join_inputs = make_df(spark, KEYED_SCHEMA, left), make_df(
        spark, KEYED_SCHEMA, right
    ).toDF("other", "key", "other_ts")
    assert rows(
        matching.interval_join(*join_inputs, "key", ("ts", "other_ts"), *bounds),
        "seq",
        "other",
    ) == sorted(
        (a[0], b[0])
        for a in left
        for b in right
        if a[1] == b[1] and bounds[0] <= b[2] - a[2] <= bounds[1]
    )

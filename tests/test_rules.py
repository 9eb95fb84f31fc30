"""Test business rules against hand-computed examples."""

import pytest
from pyspark.sql import functions as F

from eventlens.functions.slots import bitmap_slot
from eventlens.operators.bursts import DeadlinePolicy
from eventlens.operators.caps import ResetPolicy
from eventlens.plans.ads import reports as ads
from eventlens.plans.definitions import load_sql_definition
from eventlens.plans.items import reports as items
from eventlens.plans.logins import reports as logins
from eventlens.plans.logins.queries import (
    login_failure_repeat_alerts,
    login_failure_repeat_alerts_stream,
)
from eventlens.plans.marketing import reports as marketing
from eventlens.plans.orders import reports as orders
from eventlens.plans.payments import reports as payments
from eventlens.plans.traffic import reports as traffic
from eventlens.sources import feeds
from tests import brute_force
from tests.support import (
    at,
    to_epoch_seconds,
    make_df,
    add_sequence_numbers,
    rows,
    fetch_sql_rows,
)


def typed(spark, table: feeds.Table, *records: tuple):
    """Build a history table DataFrame, adding ``seq`` and converting the last field from seconds to a timestamp."""
    return make_df(
        spark,
        table.schema,
        add_sequence_numbers((*values, at(seconds)) for *values, seconds in records),
    )


@pytest.fixture
def behavior(spark):
    return typed(
        spark,
        feeds.BEHAVIOR_EVENTS,
        (1, 10, 1, "pv", 0),
        (2, 10, 1, "pv", 299),
        (1, 20, 1, "pv", 300),
        (3, 30, 2, "buy", 400),
        (10, 30, 2, "pv", 3599),
        (23, 40, 2, "pv", 3599),
        (1, 20, 1, "pv", 3600),
    )


def test_hot_items_break_ties_by_id_and_exclude_window_end(behavior):
    ranking = rows(items.hot_items(behavior))
    assert len(ranking) == 58
    assert [row[1:] for row in ranking if row[0] == at(3600)] == [
        (1, 10, 2),
        (2, 20, 1),
        (3, 30, 1),
    ]
    assert [row[2] for row in ranking if row[0] == at(3900)] == [20, 30, 40]


def test_hourly_counts(behavior):
    def collect_counts(df):
        return [row[2] for row in rows(df)]

    assert collect_counts(traffic.page_views(behavior)) == [5, 1]
    assert collect_counts(traffic.unique_visitors(behavior)) == [4, 1]
    # The bitmap also counts the buyer. Users 10 and 23 collide in a 64-bit bitmap.
    assert collect_counts(traffic.unique_visitors_bitmap(behavior)) == [5, 1]
    assert collect_counts(traffic.unique_visitors_bitmap(behavior, bits=64)) == [4, 1]


def test_bitmap_slot_handles_boundary_ids(spark):
    ids = [-(2**63), -1, 0, 7, 543462, 2**63 - 1]
    slots = make_df(spark, "id bigint", zip(ids)).withColumn(
        "slot", bitmap_slot(F.col("id"))
    )
    assert rows(slots) == [
        (
            user_id,
            sum(
                ord(char) * 61**position
                for position, char in enumerate(reversed(str(user_id)))
            )
            % 2**29,
        )
        for user_id in ids
    ]


def test_channel_counts_exclude_uninstalls(spark):
    events = [("click", 0), ("click", 9999), ("install", 10_000), ("uninstall", 11_000)]
    records = [
        ("u", behavior, "store", to_epoch_seconds(0) * 1000 + millis)
        for behavior, millis in events
    ]
    marketing_events = make_df(spark, feeds.MARKETING_EVENTS.schema, records)
    assert rows(
        marketing.channel_counts(marketing_events), "behavior", "window_end", "cnt"
    ) == [
        *(("click", at(end), 2) for end in range(10, 3601, 10)),
        *(("install", at(end), 1) for end in range(20, 3611, 10)),
    ]


@pytest.mark.parametrize(
    ("reset", "next_day"),
    [
        (ResetPolicy.ROLLING, ["dropped", "accepted"]),
        (ResetPolicy.CALENDAR_DAY, ["accepted"] * 2),
        (ResetPolicy.NEVER, ["dropped"] * 2),
    ],
)
def test_click_cap_reset_policies(spark, reset, next_day):
    clicks = [
        (1, 7, "north", "n1", seconds) for seconds in (100, 110, 120, 130, 86400, 86500)
    ]
    other_clicks = [(1, 8, "north", "n1", 140), (2, 7, "south", "s1", 150)]
    labeled_clicks = ads.cap_clicks(
        typed(spark, feeds.AD_CLICKS, *other_clicks, *clicks), limit=2, reset=reset
    )
    statuses = [status for _, status in rows(labeled_clicks, "seq", "status")]
    assert statuses == ["accepted"] * 4 + ["warned", "dropped", *next_day]
    ranking = rows(ads.province_ranking(labeled_clicks))
    assert [row[1:] for row in ranking if row[0] == at(155)] == [
        (1, "north", 3),
        (2, "south", 1),
    ]


def test_burst_repeat_and_pair_login_alerts_differ(spark):
    events_by_user = {
        1: [("fail", 0), ("fail", 1), ("fail", 2)],
        2: [("fail", 0), ("success", 0), ("fail", 1)],
        3: [("fail", 0), ("fail", 2)],
        4: [("fail", 0), ("fail", 100)],
        5: [("fail", 0), ("fail", 1), ("success", 2)],
    }
    login_events = typed(
        spark,
        feeds.LOGIN_EVENTS,
        *(
            (user, "", *event)
            for user in events_by_user
            for event in events_by_user[user]
        ),
    )
    expected_bursts = [(1, at(0), at(2), 3), (3, at(0), at(2), 2)]
    assert rows(logins.failure_bursts(login_events)) == expected_bursts
    assert rows(logins.failure_bursts(login_events, arm=DeadlinePolicy.REPEAT)) == [
        *expected_bursts,
        (4, at(0), at(100), 2),
    ]
    assert rows(logins.failure_pairs(login_events), "user_id", "first_ts") == [
        (1, at(0)),
        (1, at(1)),
        (5, at(0)),
    ]


@pytest.mark.parametrize(
    ("query", "log"),
    [
        (login_failure_repeat_alerts, "stored_logins"),
        (login_failure_repeat_alerts_stream, "valid_logins"),
    ],
)
def test_repeat_alerts_match_brute_force_on_full_tables(spark, any_dir, query, log):
    attempts = fetch_sql_rows(
        any_dir,
        f"""SELECT seq, user_id, ts, event_type = 'fail' FROM ({load_sql_definition(log)})
            WHERE event_type IN ('fail', 'success')""",
    )
    expected = brute_force.detect_bursts(
        attempts, logins.BURST_DURATION, 2, on_repeat=True
    )
    assert expected and rows(query(spark, any_dir)) == expected


def test_order_times_out_unless_paid_in_under_fifteen_minutes(spark):
    events_by_order = {
        1: [("create", 0), ("pay", 899)],
        2: [("create", 0), ("pay", 900)],
        3: [("create", 0)],
        4: [("pay", 10)],
        5: [("pay", 20), ("create", 20)],
        6: [("create", 0), ("modify", 5), ("pay", 30), ("pay", 40)],
    }
    records = (
        (order, event_type, None, seconds)
        for order in events_by_order
        for event_type, seconds in events_by_order[order]
    )
    order_events = typed(spark, feeds.ORDER_EVENTS, *records)
    assert rows(
        orders.payment_status(order_events), "order_id", "pay_ts", "status"
    ) == [
        (1, at(899), "success"),
        (2, None, "timeout"),
        (3, None, "timeout"),
        (5, at(20), "success"),
        (6, at(30), "success"),
    ]


def test_reconciliation_is_one_to_one_and_interval_match_is_many_to_many(spark):
    payment_records = [
        ("a", 100),
        ("b", 100),
        ("c", 100),
        ("d", 100),
        ("g", 200),
        ("h", 300),
        ("h", 301),
    ]
    receipt_records = [
        ("a", 105),
        ("b", 94),
        ("c", 130),
        ("d", 131),
        ("g", 201),
        ("g", 202),
        ("h", 302),
    ]
    order_events = typed(
        spark, feeds.ORDER_EVENTS, *((1, "pay", tx, t) for tx, t in payment_records)
    )
    receipts = typed(
        spark, feeds.RECEIPTS, *((tx, "card", t) for tx, t in receipt_records)
    )

    reconciled = rows(
        payments.reconcile(order_events, receipts),
        "status",
        "tx_id",
        "pay_ts",
        "receipt_ts",
    )
    assert reconciled[:3] == [
        ("matched", "a", at(100), at(105)),
        ("matched", "g", at(200), at(201)),
        ("matched", "h", at(301), at(302)),
    ]
    assert [row[:2] for row in reconciled[3:]] == [
        *(("unmatched_pay", tx) for tx in "bcdh"),
        *(("unmatched_receipt", tx) for tx in "bcdg"),
    ]
    assert (
        "".join(
            tx
            for (tx,) in rows(payments.interval_match(order_events, receipts), "tx_id")
        )
        == "abcgghh"
    )

"""A small dataset dense in boundary cases. All data, including the malformed lines, is synthetic.

Keys are heavily skewed. Time gaps are sampled from the jobs' exact thresholds, plus or minus a microsecond or
a second. The data includes ties, duplicate rows, nulls, extreme IDs, and timestamps around and before the Unix epoch.
"""

import random
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import cache
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from eventlens.sources import feeds
from tests.support import make_arrow_table

# Maximum arrival delay for all tables except the access log.
MAX_DELAY = timedelta(seconds=40)

_MICROS_PER_SECOND = 1_000_000
_BEFORE_MIDNIGHT = int(datetime(2024, 3, 9, 23, 55, tzinfo=UTC).timestamp())

_IDS = [1, 1, 1, 2, 3, -(2**63), 2**63 - 1]
_MANY_USER_IDS = [*_IDS * 8, *range(10, 40)]
_ADDRESSES = ["192.0.2.1"] * 8 + ["192.0.2.2", "2001:db8::1", ""]
_TRANSACTIONS = ["offline"] * 5 + ["t1", "t1", "t2", "T2", "t1 ", ""]
# The full-width letter sorts before the emoji by code point, but after it in UTF-16.
_PROVINCES = ["north", "north", "south", "North", "ｚ", "😀", "", "(unknown)", "(all)"]
_URLS = [
    "/",
    "/",
    "/a",
    "/a?x=1",
    "/a#top",
    "/A",
    "/b",
    "/ｚ",
    "/😀",
    "/s.JS",
    "/s.css?v=2",
    "/s.json",
    "?only",
]

_MALFORMED_COMMA_LINES = [
    None,
    "",
    " \t\x00",
    "user_id,item_id,category_id,behavior,ts",
    "1,2",
    "1;2;3;pv;1710028500",
    '"1",2,3,pv,1710028500',
    "9223372036854775808,2,3,1710028500,1710028500",
    "1\x7f,2,3,1710028500,1710028500",
    "١,2,x,1710028500,1710028500",
    "1,2,2147483648x,1710028500.5,1710028500000",
    "1,2,-1,-1,-1",
    "1,2,4102444800,4102444800,4102444800",
    ",,,,",
]
_MALFORMED_ACCESS_LINES = [
    None,
    "  ",
    "192.0.2.9 - -",
    "192.0.2.9 - - 10/03/2024:00:00:01 +0000 GET ",
    "192.0.2.9  - - 10/03/2024:00:00:01 +0000 GET /shifted",
    *(
        f"192.0.2.9 - - {timestamp} +0000 GET /bad-time"
        for timestamp in (
            "30/02/2024:00:00:00",
            "10/Mar/2024:00:00:00",
            "10/03/2024:24:00:00",
            "10/03/2024:00:60:00",
            "10/03/2024:00:00:60",
            "31/12/1969:23:59:59",
            "01/01/2100:00:00:00",
            "10/03/24:00:00:00",
            "00/03/2024:00:00:00",
            "10/03/2024:00:00:00x",
        )
    ),
]


class _LogSpec(NamedTuple):
    size: int
    gaps: Sequence[int]
    columns: Sequence[Sequence]
    delays: Sequence[int] = (0, 0, 0, 0, 1, 2, 6, MAX_DELAY.seconds)


_BEHAVIOR = _LogSpec(
    700,
    [0, 0, 0, 1, 59, 60, 299, 300, 300, 600, 900] * 8 + [1800, 3600, 86400],
    [
        _IDS,
        [*_IDS, 4, 5],
        [1, 1, 2, -(2**31)],
        ["pv"] * 5 + ["cart", "cart", "fav", "buy", "buy", "PV", "a,b", ""],
    ],
)
_CLICKS = _LogSpec(
    1300,
    [0, 0, 0, 1, 4, 5, 595, 600, 600] * 50 + [86400],
    [[1] * 12 + _IDS, [7] * 8 + [8, -9], _PROVINCES, ["port", "mill", ""]],
)
_LOGINS = _LogSpec(
    900,
    [0, 0, 0, 1, 1, 1, 2] * 20 + [57, 3600],
    [
        _MANY_USER_IDS,
        _ADDRESSES,
        ["fail"] * 10 + ["success"] * 3 + ["logout", "FAIL", ""],
    ],
)
_ORDERS = _LogSpec(
    700,
    [0, 0, 1, 1, 4, 5, 5, 6, 25, 30] * 4 + [900],
    [
        [*_IDS * 6, *range(10, 120)],
        ["create"] * 4 + ["pay"] * 4 + ["refund", "PAY", ""],
        _TRANSACTIONS,
    ],
)
_REQUESTS = _LogSpec(
    700,
    [0, 0, 0, 1, 1, 2] * 25 + [60, 1799, 1800],
    [_ADDRESSES, ["GET"] * 4 + ["get", "POST", ""], _URLS],
    [0] * 12 + [1, 60, 61, 62, 66, 300, 660, 2000],
)
_PROMOTIONS = _LogSpec(
    500,
    [0, 0, 1, 9, 10, 10] * 10 + [1800, 3600],
    [
        ["zero"] * 12 + ["", *(f"u{n}" for n in range(40))],
        ["click"] * 8
        + ["download", "install", "install", "uninstall", "Uninstall", ""],
        ["store", "store", "social", "search", "store ", "😀", "ｚ", ""],
    ],
)


def write(output_dir: Path, rows: int | None = None) -> Path:
    """Write each table to Parquet in random row order, optionally limited to ``rows`` rows."""
    for name, table in tables().items():
        shuffled_indices = random.Random(name).sample(
            range(table.num_rows), table.num_rows
        )
        pq.write_table(
            table.take(shuffled_indices).slice(0, rows), output_dir / f"{name}.parquet"
        )
    return output_dir


@cache
def tables() -> dict[str, pa.Table]:
    """Return all tables by name, with rows in arrival order."""
    receipt_spec = _ORDERS._replace(
        columns=[[*_TRANSACTIONS, "stray"], ["wallet", "card", ""]]
    )
    promotions = [
        (*row[1:-1], row[-1] and row[-1] // 1000)
        for row in _generate_history_rows("promotions", _PROMOTIONS)
    ]
    promotions += [
        ("u1", "click", "store", millis) for millis in (-1, 4102444800000, 2**63 - 1)
    ]
    rows_by_table = {
        feeds.BEHAVIOR_EVENTS: _generate_history_rows("behavior", _BEHAVIOR),
        feeds.AD_CLICKS: _generate_history_rows("clicks", _CLICKS),
        feeds.LOGIN_EVENTS: _generate_history_rows("logins", _LOGINS),
        feeds.ORDER_EVENTS: _generate_history_rows("orders", _ORDERS),
        feeds.RECEIPTS: _generate_history_rows("receipts", receipt_spec),
        feeds.MARKETING_EVENTS: promotions,
        feeds.BEHAVIOR_LINES: _generate_lines(
            "behavior lines", _BEHAVIOR, _format_comma_line, _MALFORMED_COMMA_LINES
        ),
        feeds.AD_CLICK_LINES: _generate_lines(
            "click lines", _CLICKS, _format_comma_line, _MALFORMED_COMMA_LINES
        ),
        feeds.LOGIN_LINES: _generate_lines(
            "login lines", _LOGINS, _format_comma_line, _MALFORMED_COMMA_LINES
        ),
        feeds.ORDER_LINES: _generate_lines(
            "order lines", _ORDERS, _format_comma_line, _MALFORMED_COMMA_LINES
        ),
        feeds.RECEIPT_LINES: _generate_lines(
            "receipt lines",
            receipt_spec,
            _format_comma_line,
            [None, "t1,card", "t1,card,1e9"],
        ),
        feeds.ACCESS_LINES: _generate_lines(
            "requests", _REQUESTS, _format_access_line, _MALFORMED_ACCESS_LINES
        ),
    }
    return {
        table.name: make_arrow_table(table.schema, rows)
        for table, rows in rows_by_table.items()
    }


def _generate_events(
    chance: random.Random, spec: _LogSpec, early: Sequence[int]
) -> list[list]:
    """Generate rows in arrival order, with epoch seconds as the last field. Specs with equal gaps share timestamps."""
    gap_rng = random.Random(len(spec.gaps))
    timestamps = [
        *early,
        *accumulate(gap_rng.choices(spec.gaps, k=spec.size), initial=_BEFORE_MIDNIGHT),
    ]
    events = [[*map(chance.choice, spec.columns), ts] for ts in timestamps]
    events += chance.choices(events, k=spec.size // 20)
    return sorted(events, key=lambda event: event[-1] + chance.choice(spec.delays))


def _with_seq(chance: random.Random, records: Sequence[Sequence]) -> list[tuple]:
    increments = chance.choices([1, 1, 1, 2**22, 2**24, 2**40], k=len(records))
    return [
        (seq, *record)
        for seq, record in zip(accumulate(increments, initial=-(2**44)), records)
    ]


def _generate_history_rows(seed: str, spec: _LogSpec) -> list[tuple]:
    rng = random.Random(seed)
    events = [
        (
            *values,
            ts * _MICROS_PER_SECOND
            + rng.choice([0] * 8 + [-1, 1, _MICROS_PER_SECOND // 2]),
        )
        for *values, ts in _generate_events(
            rng, spec, early=[-(10**9), -3601, -1, -1, 0, 0, 1] * 3
        )
    ]
    return _with_seq(
        rng,
        [
            [None if rng.random() < 0.02 else value for value in event]
            for event in events
        ],
    )


def _generate_lines(
    seed: str, spec: _LogSpec, formatter: Callable, malformed: Sequence[str | None]
) -> list[tuple]:
    rng = random.Random(seed)
    lines = [
        formatter(rng, event)
        for event in _generate_events(rng, spec, early=[0, 0, 1] * 4)
    ]
    for line in malformed:
        lines.insert(rng.randrange(len(lines)), line)
    return _with_seq(rng, [[line] for line in lines])


def _format_comma_line(chance: random.Random, event: list) -> str:
    *values, ts = event
    separator = chance.choice([","] * 8 + [" ,\t", "\x00,"])
    suffix = chance.choice(
        [f"{ts}"] * 8 + [f"+0{ts}", f"{ts}\r", f"{ts}\n", f"{ts},extra,"]
    )
    return separator.join([*map(str, values), suffix])


def _format_access_line(chance: random.Random, event: list) -> str:
    ip, method, url, ts = event
    ts_format = chance.choice(
        ["%d/%m/%Y:%H:%M:%S"] * 4
        + ["%-d/%-m/%Y:%-H:%-M:%-S", "\t%d/%m/%Y:%H:%M:%S\x01"]
    )
    suffix = chance.choice([""] * 4 + ["\r", " HTTP/1.1 200"])
    return f"{ip} - - {datetime.fromtimestamp(ts, UTC).strftime(ts_format)} +0800 {method} {url}{suffix}"

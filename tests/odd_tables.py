"""Generate a small edge-case test dataset. All rows, including malformed ones, are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, time, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

WALK_IN_CLIENT_ID = 5_000_000_017
CLIENTS = [-3, 0, *range(1, 46), 2**62]

# Strings that a naive comparison or CSV parser would conflate or corrupt. The last two
# sort differently by code point than in UTF-16.
TRICKY_TEXT = [
    "Loyal",
    " loyal",
    "loyal ",
    "café",
    "café",
    'so-called "loyal", late',
    '"',
    "two\nlines",
    "carriage\rreturn",
    "both\r\nendings",
    "back\\slash\\",
    "#hash",
    "null",
    "x" * 5000,
    "～",
    "\U0001f600",
]
MALFORMED_DAYS = [
    "",
    "soon",
    "14/03/2022",
    "20220314",
    "2022-3-4",
    "2022-03-4 ",
    "2022-03-4T",
    "2023-02-29",
    "2022-14-03",
    "0000-00-00",
    "0000-01-01",
    " 2022-03-14",
    "2022-03-14\n",
    "2022-03-14 10:00",
    "+2022-03-14",
    "+12022-03-14",
    "-2022-03-14",
    "2022",
    "２０２２-03-14",
]
EXPORT_LINES = [
    "client_id,quali_relation",
    "1,strained",
    "1,brand new\r",
    '"2","quoted, with ""both"""',
    "3,",
    '4,""',
    "",
    "\r",
    "client_id,quali_relation\r",
    '"client_id","quali_relation"',
    '5,"open quote',
    "6,one,too many",
    "7",
    " 8,padded id",
    "-9,signed id",
    "1234567890123456789,too long",
    ",no id",
    "0010,two returns\r\r",
    '11,in"side',
    "900,newcomer",
    "44,loyal",
    '12,"' + 'long ""remark"" ' * 2000 + '"',
]
LOG_LINES = [
    "model,accuracy,precision,recall",
    "Trees(),0.8,0.5,0.25",
    "Trees(),0.8,0.5,0.25\r",
    "<<<<<<< mine",
    "trees(),1,nan,",
    '"Linear(kind=""ridge"", w=2)",0.7,1.000,00.5',
    "=======",
    "Trees(),80%,50%,25%",
    "Trees(),1.5,0.5,0.5",
    "Trees(),.5,0.5,0.5",
    "Trees(),0.8,0.5",
    '"",0.1,0.2,0.3',
    "Nothing known,,,",
    "",
]

_LINE_FIELDS = {
    "client_id": pa.int64(),
    "date_order": pa.string(),
    "date_invoice": pa.string(),
    "sales_net": pa.decimal128(12, 2),
    "order_channel": pa.string(),
    "branch_id": pa.int64(),
    "product_id": pa.int64(),
}
_TEXT_FIELDS = {"line_no": pa.int64(), "raw_line": pa.string()}
_SCHEMAS = {
    "order_lines": {**_LINE_FIELDS, "line_note": pa.string()},
    "order_feed": {
        "feed_id": pa.int64(),
        "booked_at": pa.timestamp("us", "UTC"),
        **_LINE_FIELDS,
    },
    "client_relations": {"client_id": pa.int64(), "quali_relation": pa.string()},
    "relation_csv_lines": _TEXT_FIELDS,
    "run_log_lines": _TEXT_FIELDS,
    "retention_actions": {
        "action_id": pa.int64(),
        "client_id": pa.int64(),
        "action_date": pa.date32(),
        "kind": pa.string(),
        "cost": pa.decimal128(12, 2),
        "outcome": pa.string(),
    },
    "customer": {"c_custkey": pa.int64(), "c_mktsegment": pa.string()},
    "orders": {
        "o_orderkey": pa.int64(),
        "o_custkey": pa.int64(),
        "o_orderdate": pa.timestamp("us"),
        "o_orderpriority": pa.string(),
    },
    "lineitem": {
        "l_orderkey": pa.int64(),
        "l_partkey": pa.int64(),
        "l_suppkey": pa.int64(),
        "l_extendedprice": pa.float64(),
        "l_discount": pa.float64(),
        "l_shipdate": pa.timestamp("us"),
    },
}


def write_edge_case_tables(data_dir: Path, empty: bool = False, seed: int = 7) -> str:
    """Write each table to ``data_dir`` as Parquet. If ``empty``, write only the schemas."""
    rng = random.Random(seed)
    tables = {
        "order_lines": _generate_history(rng),
        "order_feed": _generate_feed(rng),
        "client_relations": _generate_relations(rng),
        "relation_csv_lines": [(3 * n, line) for n, line in enumerate(EXPORT_LINES)],
        "run_log_lines": list(enumerate(LOG_LINES)),
        **_generate_warehouse_tables(rng),
        "retention_actions": _generate_actions(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        records = [] if empty else [dict(zip(_SCHEMAS[name], row)) for row in rows]
        table = pa.Table.from_pylist(records, pa.schema(_SCHEMAS[name]))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.06 else value


def _generate_date_string(rng: random.Random, day: date) -> str | None:
    return _maybe_null(
        rng, rng.choice(MALFORMED_DAYS) if rng.random() < 0.04 else day.isoformat()
    )


def _generate_line(rng: random.Random, client_id: int | None, day: date) -> tuple:
    # Use few distinct amounts and lags so that ties, zero totals and exact 50% drops are common.
    amount = rng.choice(
        ["100", "100", "50", "200", "0", "-100", "0.01", "33.33", "4000"]
    )
    return (
        client_id,
        _generate_date_string(rng, day),
        _generate_date_string(rng, day + timedelta(rng.choice([0, 0, 0, 1, 4, -3]))),
        _maybe_null(rng, Decimal(amount)),
        _maybe_null(rng, rng.choice(["web"] * 12 + ["phone"] * 6 + ["", *TRICKY_TEXT])),
        _maybe_null(rng, rng.choice([9, 10, 100, -1])),
        _maybe_null(rng, rng.randrange(12)),
    )


def _generate_history(rng: random.Random) -> list[tuple]:
    start, lines = date(2022, 1, 1), []
    for client_id in [None, *CLIENTS]:
        min_offset = rng.choice([0, 0, 200])
        max_offset = rng.choice([280, 370, 460, 550, 690, 690, 690])
        for _ in range(rng.choice([1, 10, 16, 24, 40])):
            day = start + timedelta(rng.randrange(min_offset, max_offset + 1, 10))
            lines += [
                _generate_line(rng, client_id, day)
                for _ in range(rng.choice([1, 1, 3]))
            ]
    days = [start + timedelta(rng.randrange(0, 691, 3)) for _ in range(len(lines) // 2)]
    lines += [_generate_line(rng, WALK_IN_CLIENT_ID, day) for day in days]
    lines += [
        _generate_line(rng, 1, date(1969, 12, 30)),
        _generate_line(rng, 2, date(1969, 12, 31)),
    ]
    lapsed_weekly_dates = [start + timedelta(offset) for offset in range(560, 660, 7)]
    lines += [
        (902, day.isoformat(), None, Decimal(5), "edi", 9, 1)
        for day in lapsed_weekly_dates
    ]
    lines += rng.sample(lines, 80)
    return [
        (*line, rng.choice([None, None, None, 'a "note"\non two lines']))
        for line in lines
    ]


def _generate_feed(rng: random.Random) -> list[tuple]:
    lines = []
    for feed_id in range(300):
        booked_on = date(2023, 12, 1) + timedelta(
            rng.choice([37, 38, rng.randrange(110)])
        )
        booked_at = datetime.combine(
            booked_on, rng.choice([time.min, time.max]), timezone.utc
        )
        day = booked_on - timedelta(rng.choice([0, 0, 0, 10, -2, rng.randrange(900)]))
        client_id = rng.choice(
            [WALK_IN_CLIENT_ID, None, 900, *CLIENTS[::2], *CLIENTS[:9]]
        )
        lines.append((feed_id, booked_at, *_generate_line(rng, client_id, day)))
    rekeyed_duplicates = [
        (1000 + n, *line[1:]) for n, line in enumerate(rng.sample(lines, 10))
    ]
    return lines + rekeyed_duplicates + rng.choices(lines, k=60)


def _generate_relations(rng: random.Random) -> list[tuple]:
    labels = ["loyal"] * 20 + ["casual"] * 20 + [None, None, "", *TRICKY_TEXT]
    client_ids = [
        WALK_IN_CLIENT_ID,
        WALK_IN_CLIENT_ID,
        900,
        901,
        *CLIENTS[:-4],
        CLIENTS[-1],
        *rng.sample(CLIENTS, 6),
    ]
    rows = [(client_id, rng.choice(labels)) for client_id in client_ids]
    return rows + rows[5:8] + [(None, label) for label in TRICKY_TEXT]


def _generate_actions(rng: random.Random) -> list[tuple]:
    actions = [
        (
            action_id,
            rng.choice([WALK_IN_CLIENT_ID] * 20 + [None, 903, *CLIENTS]),
            _maybe_null(
                rng,
                date(2022, 4, 1) + timedelta(rng.choice([0, 90, rng.randrange(700)])),
            ),
            _maybe_null(rng, rng.choice(["call"] * 20 + ["", *TRICKY_TEXT])),
            _maybe_null(
                rng, Decimal(rng.choice(["0", "0.01", "0.02", "-5", "9999999999.99"]))
            ),
            _maybe_null(
                rng, rng.choice(["saved", "saved", "lost", "lost", "open", "Saved"])
            ),
        )
        for action_id in range(400)
    ]
    return actions + rng.choices(actions, k=40)


def _generate_warehouse_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def generate_timestamp() -> datetime | None:
        hours = 24 * rng.randrange(700) + rng.choice([0, 23])
        return _maybe_null(rng, datetime(1995, 1, 1) + timedelta(hours=hours))

    prices = [100.0] * 12 + [
        0.125,
        -0.125,
        19.994,
        9_999_999_999.996,
        1e300,
        math.nan,
        math.inf,
    ]
    discounts = [0.0, 0.1] * 6 + [0.375, -0.375, 99.996, math.nan, None]
    return {
        "customer": [
            (n, _maybe_null(rng, rng.choice(["AUTO", "HOME", ""]))) for n in range(25)
        ],
        "orders": [
            (
                n,
                _maybe_null(rng, rng.randrange(28)),
                generate_timestamp(),
                _maybe_null(rng, rng.choice("ABC")),
            )
            for n in range(400)
        ],
        "lineitem": [
            (
                rng.choice([7, rng.randrange(420), rng.randrange(420)]),
                _maybe_null(rng, rng.randrange(9)),
                _maybe_null(rng, rng.randrange(4)),
                _maybe_null(rng, rng.choice(prices)),
                rng.choice(discounts),
                generate_timestamp(),
            )
            for _ in range(1500)
        ],
    }

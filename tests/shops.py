"""Small retail test datasets. All customers, items and corrupt records are synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillsight import schemas

TABLES = {
    "retail_transactions": schemas.RAW_TRANSACTIONS,
    "transaction_feed": schemas.FEED,
    "inferred_transactions": schemas.CSV_RAW,
    "csv_records": schemas.CSV_ARCHIVE,
    "lookup_requests": schemas.LOOKUP_REQUESTS,
    "winback_contacts": schemas.CONTACTS,
}
ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}

HEADER = 'Nº,Code,"Text, long",Qty,When,Price,Buyer,Ship to'
HISTORY_START = datetime(2023, 3, 12, 2, 30)
FEED_START = datetime(2024, 6, 1)
COUNTRIES = [
    None,
    "",
    "Home ",
    "home",
    'Isles, "Outer"',
    "two\nlines",
    "back\\slash",
    "～",
    "\U0001f381",
    "null",
]
EDGE_CASE_IDS = [
    None,
    "",
    "GUEST",
    "NaN",
    "1,5",
    "-7",
    "6.5",
    "-6.5",
    str(2**63 - 1),
    str(-(2**63)),
    str(2**63),
    "٤٢",
]


def line(
    customer="1.0",
    invoice="1001",
    when="2024-01-01 10:00",
    price="5.00",
    quantity=1,
    stock="A1",
    country="Home",
):
    """Build an invoice line matching the raw transactions schema."""
    timestamp = datetime.fromisoformat(when) if isinstance(when, str) else when
    return (
        invoice,
        stock,
        "mug",
        quantity,
        timestamp,
        price and Decimal(price),
        customer,
        country,
    )


def write_table(path: Path, rows: list[tuple], schema: str) -> None:
    types = {
        name: ARROW_TYPES[dtype] for name, dtype in schemas.column_types(schema).items()
    }
    pq.write_table(
        pa.Table.from_pylist([dict(zip(types, row)) for row in rows], pa.schema(types)),
        path,
    )


def write_retail_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    for name, schema in TABLES.items():
        write_table(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def _generate_lines(
    rng: random.Random,
    count: int,
    start: datetime,
    day_offsets: list[int],
    customers: int,
) -> list[tuple]:
    """Generate invoice lines with many ties, duplicates and invalid values, skewed so one customer has about a third."""

    def maybe_edge_case(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.08 else default

    rows = []
    for _ in range(count):
        customer = 1 if rng.random() < 0.33 else rng.randint(2, customers)
        timestamp = start + timedelta(
            days=rng.choice(day_offsets),
            microseconds=maybe_edge_case(0, 1, -1),
            hours=maybe_edge_case(0, 21.5),
        )
        rows.append(
            line(
                customer=maybe_edge_case(
                    rng.choice(["{}.0", "{}", "00{}", " {}.00 "]).format(customer),
                    *EDGE_CASE_IDS,
                ),
                invoice=maybe_edge_case(
                    str(rng.randint(1, count // 3)), None, "", "C1", "c1", " C1"
                ),
                when=maybe_edge_case(timestamp, None),
                price=maybe_edge_case(
                    rng.choice(["2.50", "5.00", "120.05", "900.00"]), None, "0", "-1"
                ),
                quantity=maybe_edge_case(rng.choice([1, 2]), None, 0, -1, -3),
                stock=maybe_edge_case(f"A{rng.randint(1, 14)}", None, "", "a1", "A1 "),
                country=rng.choice(COUNTRIES) if rng.random() < 0.3 else "Home",
            )
        )
    return rows + rng.sample(rows, count // 10)


def _csv_archive(history: list[tuple]) -> list[tuple]:
    def format_record(row: tuple) -> str:
        fields = (
            f"{value:%Y-%m-%d %H:%M:%S}" if isinstance(value, datetime) else value
            for value in row[:7]
        )
        return (
            ",".join("NA" if value is None else str(value) for value in fields)
            + ",Côte"
        )

    edge_case_records = [
        "",
        " ",
        HEADER,
        '1,A,"7"" tall, blue",2,3/7/2024 9:05,2.675, 42.0 ,"Isles, Outer"',
        '1,A,7" tall \\,+2,,.5,4.2e1,""',
        '1,A,a""b,"2","N/A",1.,"42", x ',
        '#1,A, "spaced",,None,nan,42,\\',
        '1,A,"ends in \\",2,,1,42,""""',
        '1,A,"12" ruler,2,,1,42,"a""""b"',
        "1,A,bare\rreturn and \x00 and \x85,2,,1,42,ends in return\r",
        '1,A,x,2,,1,42,"cut off',
        '1,A,x,2,,1,42,"cut off""',
        "1,A,x,2,,1,42",
        "1,A,x,2,,1,42,Home,",
        "1,A,x,2.0,,1,42,Home",
        "1,A,x,9223372036854775807,,1,42,Home",
        "1,A,x,9223372036854775808,,1,42,Home",
        "1,A,x,2,,1d,42,Home",
        "1,A,x,2,,inf,42,Home",
        "1,A,x, ,,1,42,Home",
        "1,A,x,2,,1, NA,Home",
        "1,A,x,a dozen,,1,,Home",
        ",,,,,,,",
        '1,A,"' + 'long "" text, ' * 5000 + '",2,,1,42,Home',
    ]
    files = {
        "first.csv": [HEADER, *map(format_record, history[:400])],
        "_overlap 100% +é*.csv": [HEADER, *map(format_record, history[350:])],
        "odd.csv": [HEADER, *edge_case_records],
        "header_like_a_record.csv": ["1,A,x,2,,1,42,Home"] * 2,
        "header_only.csv": [HEADER],
        "seven.csv": ["a,b,c,d,e,f,g", "1,A,x,2,,1,42,Home", ""],
        "open_quote.csv": ['a,b,c,d,e,f,g,"h', "1,A,x,2,,1,42,Home"],
        "blank_header.csv": ["", HEADER, "1,A,x,2,,1,42,Home"],
    }
    return [
        (name, 5 + 1000 * i, record.encode("latin-1", "replace"))
        for name, records in files.items()
        for i, record in enumerate(records)
    ][::-1]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all six tables with boundary values: 64-bit IDs, maximum amounts, microsecond offsets and empty months."""
    rng = random.Random(seed)
    history = _generate_lines(
        rng,
        900,
        HISTORY_START,
        [0, 30, 60, 76, 200, 238, 265, 355, 364, 365, 420, 445],
        customers=160,
    )
    history += [
        line("500", "9", None),
        line("501", "9", price="99999999.99", quantity=2**31 - 1),
    ]
    history += [line("502", "9", quantity=-2)] + [line("3", "77")] * 300

    feed_lines = (
        _generate_lines(
            rng, 400, FEED_START, [0, 1, 30, 31, 76, 77, 152, 160, 229], customers=200
        )
        + history[:40]
    )
    delays = [timedelta(hours=hours) for hours in (0, 0, 0, 1, 72, 73, 2500, -4000)] + [
        timedelta(3, 0, 1)
    ]
    feed = [
        (i, (row[4] or FEED_START) + rng.choice(delays), *row)
        for i, row in enumerate(feed_lines)
    ]
    feed = [
        (i, min(max(arrival, FEED_START), datetime(2024, 9, 30)), *row)
        for i, arrival, *row in feed
    ]

    dates = [
        "2024-03-10 02:30:00",
        "3/7/2024 9:05",
        "03/07/2024 09:05",
        "2024-03-07 09:05:00",
        None,
    ] * 3
    dates += [
        "",
        "2/30/2024 9:05",
        "2024-03-07",
        "0000-00-00 00:00:00",
        " 3/7/2024 9:05",
        "3/7/2024 25:00",
    ]
    prices = [2.675, 0.001, 1.005, 2.68, 99999999.994] * 3 + [
        99999999.995,
        float("nan"),
        float("inf"),
        None,
        0.0,
    ]
    ids = [1.0, 2.5, -2.5, 0.49999999999999994, 2.0**62] * 3 + [
        2.0**63,
        float("nan"),
        float("-inf"),
        None,
    ]
    inferred = [
        (
            "1",
            "A",
            "mug",
            *map(
                rng.choice,
                ([1, 2**31 - 1, 2**31, -1], dates, prices, ids, ["Home", None]),
            ),
        )
        for _ in range(400)
    ]

    lookup_inputs = [
        "1",
        "1",
        "+2",
        "3.9",
        " 4\t",
        " 5\n",
        "60e-1",
        ".5",
        "-7.9",
        "-.5",
        "1e30",
        "1e999",
        "9" * 400,
    ]
    lookup_inputs += [
        None,
        "",
        "  ",
        "abc",
        "nan",
        "inf",
        "12d",
        "0x1F",
        "1_0",
        "٤٢",
        "1 2",
        str(2**63),
        str(-(2**63)),
        "500",
    ]
    contacts = [
        (
            i,
            rng.choice(["spring", "Spring", "call"]),
            rng.choice([f"{rng.randint(1, 120)}.0"] * 9 + [rng.choice(EDGE_CASE_IDS)]),
            rng.choice(["offer", "control", " OFFER", "Control ", "pilot", None]),
            rng.choice(
                [FEED_START + timedelta(days) for days in (0, 1, 46, 130)] + [None]
            ),
        )
        for i in range(500)
    ]
    return {
        "retail_transactions": history,
        "transaction_feed": feed + feed[:20],
        "inferred_transactions": inferred,
        "csv_records": _csv_archive(history[:990]),
        "lookup_requests": [
            (i, FEED_START, text) for i, text in enumerate(lookup_inputs)
        ],
        "winback_contacts": [*contacts, (500, "offer only", "1", "offer", FEED_START)],
    }

"""Small shop datasets for tests. All rows are synthetic, and some are deliberately invalid."""

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillstar.schemas import (
    FEED_FILES,
    INVOICE_FEED,
    MONEY,
    STAR_SCHEMA_TABLES,
    TableSpec,
)

SHOP_TABLES = (INVOICE_FEED, FEED_FILES, *STAR_SCHEMA_TABLES)

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(18, 2),
}

# Fact files written by other tools use narrower types than the declared schema.
STORED_TYPES = {"quantity": "int", "total": MONEY}

CUSTOMERS = [*range(1, 90), 0, -1, 2**40]
COUNTRIES = ["Arden"] * 8 + [
    "arden",
    "Arden ",
    "Şelva",
    "",
    "L" * 30,
    "L" * 31,
    *[f"Land {n}" for n in range(9)],
]
CODES = [
    *[f"{n:03d}" for n in range(30)],
    "1",
    "a1",
    "A1",
    "A1 ",
    "O'${x}\\",
    "ｚ",
    "😀" * 15,
    "K" * 16,
]
EDGE_CASE_NAMES = [
    "JOE'S CAP",
    "JOES CAP",
    "nan",
    "",
    "  ",
    "é" * 40,
    "'" + "N" * 40,
    "N" * 41,
]
NAMES = [f"ITEM {n}" for n in range(40)] + EDGE_CASE_NAMES
PRICES = [
    Decimal(price)
    for price in ["1.00"] * 6 + ["2.55", "0.01", "0.00", "-3.10", "899.99"]
]
QUANTITIES = [1, 1, 2, 2, 3, 6, 12, 0, -1, -2, -30, 900]

BAD_DATES = [
    *(
        "",
        "pending",
        "2/30/2023 9:00",
        "13/1/2023 9:00",
        "1/1/2023 24:00",
        "1/1/2023 9:60",
        "1/1/23 9:00",
    ),
    *(
        " 1/1/2023 9:00",
        "1/1/2023 9:00 ",
        "1/1/2023 9:00\n",
        "001/1/2023 9:00",
        "1/1/2023 9:00:00",
        "1/1/0000 9:00",
    ),
    *(
        "2023-1-1 09:00:00",
        "2023-01-01T09:00:00",
        "2023-01-01 09:00",
        "2023-01-01 09:00:60",
        "2023-02-29 09:00:00",
    ),
]


def write_table(path: Path, spec: TableSpec, rows: Sequence[Sequence]) -> None:
    types = {
        column: STORED_TYPES.get(column, declared_type)
        for column, declared_type in spec.columns.items()
    }
    schema = pa.schema(
        [(column, ARROW_TYPES[sql_type]) for column, sql_type in types.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(spec.columns, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_shop(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write every shop table as Parquet. Tables that are not provided are written empty."""
    for spec in SHOP_TABLES:
        write_table(folder / f"{spec.name}.parquet", spec, tables.get(spec.name, []))
    return str(folder)


def date_row(ts: datetime) -> tuple:
    parts = (ts.year, (ts.month + 2) // 3, ts.month, ts.day, ts.hour, ts.minute)
    return (f"{ts:%Y%m%d%H%M}", ts, *parts, f"{ts:%A}")


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate low-cardinality tables with many ties, duplicates, nulls, orphaned keys and boundary values.

    The data is skewed: one duplicated line makes up a third of the feed, and one customer has a third of the facts.
    """
    rng = random.Random(seed)
    timestamps = [
        datetime(2022, 1, 1) + timedelta(minutes=rng.randrange(500 * 1440))
        for _ in range(70)
    ]
    timestamps += [datetime(2023, 3, 26, 1, minute) for minute in (0, 30, 59)] + [
        datetime(2022, 12, 31, 23, 59)
    ]

    def inject_nulls(row: tuple, start: int = 1) -> tuple:
        return (
            *row[:start],
            *[None if rng.random() < 0.04 else value for value in row[start:]],
        )

    def subsample(values: list) -> list:
        return [value for value in values if rng.random() < 0.85]

    def generate_invoice_lines(num_invoices: int) -> list[tuple]:
        lines = []
        for _ in range(num_invoices):
            invoice_id = rng.choice(["", "", "", "", "C", "c", "LONG-INV"]) + str(
                rng.randrange(300)
            )
            customer = 1 if rng.random() < 1 / 3 else rng.choice(CUSTOMERS)
            invoice_ts = rng.choice(timestamps)
            for _ in range(rng.choice([1, 2, 4, 9])):
                ts = rng.choice(timestamps) if rng.random() < 0.1 else invoice_ts
                lines.append(
                    (invoice_id, ts, rng.choice(CODES), customer, rng.choice(PRICES))
                )
        return lines

    existing_lines = generate_invoice_lines(350)
    facts = []
    for invoice_id, ts, code, customer, price in existing_lines:
        quantity = rng.choice(QUANTITIES)
        facts.append(
            inject_nulls(
                (
                    invoice_id,
                    f"{ts:%Y%m%d%H%M}",
                    code,
                    customer,
                    quantity,
                    price,
                    quantity * price,
                ),
                0,
            )
        )
    facts += rng.choices(facts, k=60)

    incoming_lines = generate_invoice_lines(200) + rng.choices(existing_lines, k=150)
    feed = []
    for invoice_id, ts, code, customer, price in incoming_lines + rng.choices(
        incoming_lines, k=500
    ):
        date_strings = [
            f"{ts.month}/{ts.day}/{ts:%Y} {ts.hour}:{ts:%M}",
            f"{ts:%m/%d/%Y %H:%M}",
        ]
        invoice_date = rng.choice(
            BAD_DATES
            if rng.random() < 0.05
            else [*date_strings, f"{ts:%Y-%m-%d %H:%M}:59"]
        )
        name = (
            rng.choice(NAMES[35:]) if rng.random() < 0.03 else NAMES[CODES.index(code)]
        )
        country = (
            None if customer % 7 == 0 or rng.random() < 0.3 else rng.choice(COUNTRIES)
        )
        quantity = rng.choice(
            [2**31 - 1, -(2**31)] if rng.random() < 0.01 else QUANTITIES
        )
        delivery_date = ts.date() + timedelta(
            days=rng.choice([-1, 0, 1, 1, 1, 2, 7, 8, 70])
        )
        feed.append(
            inject_nulls(
                (
                    delivery_date,
                    invoice_id,
                    code,
                    name,
                    quantity,
                    invoice_date,
                    price,
                    customer,
                    country,
                )
            )
        )
    feed += [
        (line[0] + timedelta(days=rng.randrange(3)), *line[1:])
        for line in rng.choices(feed, k=150)
    ]
    duplicate_line = (
        "77",
        "001",
        "ITEM 1",
        1,
        "5/5/2022 5:05",
        Decimal("1.00"),
        1,
        "Arden",
    )
    feed += [
        (date(2022, 5, rng.choice([6, 7, 20])), *duplicate_line)
        for _ in range(len(feed) // 2)
    ]
    rng.shuffle(feed)

    return {
        "invoice_feed": [(3 * i + 1, *line) for i, line in enumerate(feed)],
        "fact_invoices": [(2 * i - 99, *fact) for i, fact in enumerate(facts)],
        "dim_customer": [
            inject_nulls((customer, rng.choice(COUNTRIES)))
            for customer in subsample(CUSTOMERS)
        ],
        "dim_product": [
            inject_nulls((code, rng.choice(NAMES))) for code in subsample(CODES)
        ],
        "dim_date": [
            inject_nulls(date_row(ts))
            for ts in [*subsample(timestamps), datetime(2023, 9, 1)]
        ],
    }

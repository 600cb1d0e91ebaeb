"""Small source exports for tests. All values, including the malformed CSV text, are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.sources.schemas import MILESTONES, RAW_TABLES, SOURCE_TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}

Rows = Sequence[dict | tuple]


def write_rows(path: Path, table_name: str, rows: Rows) -> None:
    """Write rows of a source table as one Parquet file. Missing columns are filled with nulls."""
    columns = SOURCE_TABLES[table_name].columns
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in columns.items()]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_export(folder: Path, **tables: Rows) -> str:
    """Write all source tables. Tables that are not provided are written empty."""
    for table_name in SOURCE_TABLES:
        write_rows(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def order(
    order_id: str,
    purchase: str,
    customer_id: str = "c",
    status: str | None = "delivered",
    **times: str,
) -> dict:
    """Build an order row from milestone timestamps keyed by role. ``arrived_at`` defaults to the purchase time."""
    times = {"purchase": purchase, "arrived_at": purchase, **times}
    timestamps = {
        MILESTONES.get(role, role): datetime.fromisoformat(text)
        for role, text in times.items()
    }
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_status": status,
        **timestamps,
    }


def make_item(
    order_id: str,
    item_id: int = 1,
    price: int = 10,
    product_id: str = "p",
    seller_id: str = "s",
) -> tuple:
    """Build an order item row with a freight value of 1."""
    return order_id, item_id, product_id, seller_id, Decimal(price), Decimal(1)


def make_customer_update(
    update_id: int, customer_id: str, city: str, updated_at: str
) -> tuple:
    """Build a customer update row."""
    return (
        update_id,
        customer_id,
        None,
        1,
        city,
        "AA",
        datetime.fromisoformat(updated_at),
    )


def update(update_id: int, day: int, row: dict) -> dict:
    """Convert an order row to an update dated on the given day of July 2024."""
    return {**row, "update_id": update_id, "updated_at": datetime(2024, 7, day)}


def append_source_files(folder: Path | str, **tables: Rows) -> str:
    """Append one Parquet file to each of the given tables in an export."""
    for table_name, rows in tables.items():
        table_path = Path(folder, f"{table_name}.parquet")
        if table_path.is_file():
            temp_path = table_path.rename(table_path.with_suffix(".first"))
            table_path.mkdir()
            temp_path.rename(table_path / "0.parquet")
        write_rows(
            table_path / f"{len(list(table_path.iterdir()))}.parquet", table_name, rows
        )
    return str(folder)


def make_order_tables(orders: Sequence[dict]) -> dict[str, Rows]:
    """Build the raw order tables with one valid item and one payment per order."""
    order_ids = dict.fromkeys(row["order_id"] for row in orders)
    return {
        "raw_orders": orders,
        "raw_order_items": [make_item(order_id) for order_id in order_ids],
        "raw_order_payments": [
            (order_id, 1, "card", 1, Decimal(11)) for order_id in order_ids
        ],
    }


def write_sample_export(folder: Path, orders: Sequence[dict], **tables: Rows) -> str:
    """Write an export with one valid item per order. Entries in ``tables`` override the defaults."""
    defaults = {
        "raw_customers": [("c", "u", 1, "alba", "AA")],
        "raw_sellers": [("s", 1, "alba", "AA")],
        "raw_products": [("p", "livros")],
        "raw_category_translation": [("livros", "books")],
        "raw_geolocation": [(1, -10.0, -40.0, "alba", "AA")],
    }
    return write_export(folder, **{**defaults, **make_order_tables(orders), **tables})


# Labels that collide with built-in report labels, differ only in case or whitespace, or have an unusual sort order.
LABELS = [
    None,
    "",
    "ALL",
    "all",
    "unknown",
    "são",
    "Sao",
    "sao ",
    "z",
    "\uff5e",
    "\U0001f600",
    "é" * 51,
    "o'x",
]

# Calendar bounds, load cutoffs, DST transitions in the test session's time zone, and the sentinel timestamp.
BOUNDARY_TIMESTAMPS = [
    "2014-12-31 23:59:59.999999",
    "2015-01-01 00:00:00",
    "2024-12-31 23:59:59.999999",
    "2025-01-01 00:00:00",
    "2023-01-01 00:00:00",
    "2023-07-01 00:00:00",
    "2023-03-12 02:30:00",
    "2023-11-05 01:30:00.5",
    "1900-01-01 00:00:00",
]

CSV_VALUES = {
    "string": [
        "a",
        "",
        '""',
        "null",
        " b ",
        '"x,y"',
        '"""hi"""',
        '"two\r\nlines\n"',
        "c:\\",
        '"\\"',
        "ó\U0001f600",
    ],
    "smallint": ["1", "-0", "007", "", '"5"', "32767"],
    "int": ["1", "0", "-12", "", "2147483647"],
    "bigint": ["01037", "1037", "", "-9223372036854775808"],
    "double": ["1.50", "1.5", "-0", "0", "", "-23"],
    "decimal(18,2)": ["1.5", "1.50", "0", "", "-3.25", "0009999999999999999.99"],
    "timestamp_ntz": [
        "2024-02-29 23:59:59",
        "2023-03-12 02:30:00",
        "",
        "0001-01-01 00:00:00",
        '"1582-10-10 12:00:00"',
    ],
}
BAD_QUOTING = ['a"b', '"open', '"x"y', ' "x"', "bare\nbreak", "a,b"]
BAD_NUMBERS = [
    "+1",
    " 1",
    "1 ",
    "1.",
    ".5",
    "1e3",
    "1.005",
    "NaN",
    '"1,5"',
    "\u0661",
    '"1\n"',
]
OVERFLOWS = ["32768", "2147483648", "9" * 17, "9" * 400]
INVALID_TIMESTAMPS = [
    "2023-02-30 10:00:00",
    "2023-01-01 24:00:00",
    "2023-01-01 10:00:60",
    "0000-01-01 00:00:00",
]
MALFORMED_TIMESTAMPS = ["2023-01-01", "2023-01-01T10:00:00", "2023-1-1 1:00:00"]
BAD_CSV_VALUES = (
    BAD_QUOTING + BAD_NUMBERS + OVERFLOWS + INVALID_TIMESTAMPS + MALFORMED_TIMESTAMPS
)


class EdgeCaseGenerator(random.Random):
    """Random data generator that samples from small value pools to make ties and collisions common."""

    def sometimes(
        self, probability: float, rare_values: Sequence, default: object
    ) -> object:
        return self.choice(rare_values) if self.random() < probability else default

    def moment(self) -> datetime:
        base_time = datetime(2022, 7, 1, self.choice([0, 12, 23])) + timedelta(
            days=13 * self.randrange(55)
        )
        timestamp = base_time + timedelta(seconds=self.choice([0, 0.25, 0.75, 3599.5]))
        return self.sometimes(
            0.06, list(map(datetime.fromisoformat, BOUNDARY_TIMESTAMPS)), timestamp
        )

    def after(self, start: datetime) -> datetime | None:
        delta = timedelta(
            days=self.choice([-2, 0, 0, 1, 3, 4, 8, 60]),
            seconds=self.choice([-0.25, 0, 0, 0.25, 4000]),
        )
        return self.sometimes(0.25, [None, None, None, self.moment()], start + delta)

    def member(self, prefix: str, count: int) -> str | None:
        """Return a foreign key that is skewed toward the first ID and occasionally null or orphaned."""
        valid_id = f"{prefix}{self.choice([0, self.randrange(count)])}"
        return self.sometimes(
            0.05, [None, f"{prefix}-absent", f"{prefix}{count}"], valid_id
        )

    def amount(self) -> Decimal | None:
        return self.sometimes(
            0.1,
            [None],
            Decimal(self.choice(["0", "-5", "10", "10", "10.01", "20", "19.98"])),
        )

    def labels(self) -> list[str | None]:
        return self.choices(LABELS, k=2)

    def address(self) -> tuple:
        return self.choice([None, *range(12)]), *self.labels()

    def point(self) -> tuple:
        coordinates = [
            self.sometimes(0.2, [None, 0, 80], self.gauss(-20, 3)) for _ in range(2)
        ]
        return self.choice([None, *range(4, 10)]), *coordinates, *self.labels()

    def order(self, order_id: str, purchase: datetime) -> tuple:
        status = self.sometimes(
            0.7,
            ["canceled", "created", "Canceled", "delivered ", "unknown", None],
            "delivered",
        )
        return (
            order_id,
            self.member("c", 60),
            status,
            purchase,
            *(self.after(purchase) for _ in range(4)),
        )

    def record(self, table_name: str) -> tuple:
        columns = RAW_TABLES[table_name].columns
        fields = [
            self.sometimes(0.06, BAD_CSV_VALUES, self.choice(CSV_VALUES[dtype]))
            for dtype in columns.values()
        ]
        header = ",".join(columns)
        quoted_header = ",".join(f'"{column}"' for column in columns)
        bad_lines = [
            None,
            "",
            "  ",
            '""',
            header,
            quoted_header,
            "\ufeff" + header,
            f'"{header}"',
            ",".join(fields[1:]),
        ]
        return (
            self.sometimes(0.02, ["RAW_ORDERS", "other"], table_name),
            self.choice(["a.csv", "A.csv", "", "../ó =%.csv", "_b", "x" * 255]),
            self.sometimes(0.15, bad_lines, ",".join(fields)),
        )

    def repeated(self, rows: Iterable[tuple]) -> list[tuple]:
        """Shuffle the rows, then append 20% random duplicates and 20 copies of the first input row."""
        rows = list(rows)
        return (
            self.sample(rows, len(rows))
            + self.choices(rows, k=len(rows) // 5)
            + rows[:1] * 20
        )


def generate_edge_case_tables(seed: int, n_orders: int = 400) -> dict[str, Rows]:
    """Generate about ``n_orders`` orders with nulls, duplicates, ties, orphans, subsecond times and boundary dates."""
    rng = EdgeCaseGenerator(seed)
    choice = rng.choice
    purchases = {f"o{i}": rng.moment() for i in range(n_orders + 20)}
    orders = [rng.order(*entry) for entry in list(purchases.items())[:n_orders]]
    updates = [
        rng.sometimes(
            0.3, orders, rng.order(choice(list(purchases)[-120:]), rng.moment())
        )
        for _ in range(200)
    ]
    addresses = [rng.address() for _ in range(3)]
    updated_customer_ids = [
        f"c{choice([0, 60, rng.randrange(70)])}" for _ in range(300)
    ]
    categories = [None, "k0 ", "K0", *(f"k{i}" for i in range(20))]
    edge_case_points = [(0, 0, 0), (1, None, 1), (2, math.nan, 1), (3, 95, math.inf)]
    sources = rng.choices(
        [name for name in RAW_TABLES if name != "raw_sellers"], k=4 * n_orders
    )
    tables = {
        "raw_customers": [
            (
                f"c{i}",
                choice([None, f"c{i + 1}", rng.member("u", 90)]),
                *choice([addresses[0], rng.address()]),
            )
            for i in range(60)
        ],
        "raw_sellers": [(f"s{i}", *rng.address()) for i in range(30)],
        "raw_products": [
            (f"p{i}", choice(categories), *rng.choices([None, -1, 500], k=5))
            for i in range(60)
        ],
        "raw_category_translation": [
            (f"k{i}", name) for i, name in enumerate([*LABELS, "z", "y", "x"])
        ],
        "raw_geolocation": rng.repeated(
            [*edge_case_points, *(rng.point() for _ in range(150))]
        ),
        "raw_orders": rng.repeated(
            (*row, row[3] + timedelta(choice([0, 0, 0, 20, 200]))) for row in orders
        ),
        "raw_order_items": rng.repeated(
            (
                order_id,
                item_id,
                rng.member("p", 60),
                rng.member("s", 25),
                rng.amount(),
                rng.amount(),
            )
            for order_id in purchases
            for item_id in rng.sample([-1, 1, 2, 3, 256], choice([0, 1, 1, 2, 4]))
        ),
        "raw_order_payments": rng.repeated(
            (
                order_id,
                payment_seq,
                choice(LABELS[:6]),
                choice([None, -1, 0, 1, 2, 6, 7, 255, 256]),
                rng.amount(),
            )
            for order_id in purchases
            for payment_seq in rng.sample(
                [0, 1, 2, 10, 300], choice([0, 1, 1, 1, 1, 2, 3])
            )
        ),
        "raw_order_reviews": rng.repeated(
            (
                f"r{i}",
                order_id,
                choice([None, -1, *range(7)]),
                *rng.labels(),
                rng.after(purchase),
            )
            for order_id, purchase in purchases.items()
            for i in rng.sample(range(50), choice([0, 1, 1, 3]))
        ),
        "customer_updates": rng.repeated(
            (
                update_id,
                customer_id,
                f"u{rng.randrange(900)}",
                *choice([*addresses, rng.address()]),
                rng.moment(),
            )
            for update_id, customer_id in enumerate(updated_customer_ids)
        ),
        "order_updates": rng.repeated(
            (update_id, *row, datetime(2024, 7, choice([1, 2, 3])))
            for update_id, row in enumerate(updates)
        ),
        "landing_records": [(i, *rng.record(name)) for i, name in enumerate(sources)],
        "seller_updates": rng.repeated(
            (i, f"s{rng.randrange(33)}", *rng.address(), rng.moment())
            for i in range(40)
        ),
        "product_updates": rng.repeated(
            (
                i,
                f"p{choice([60, rng.randrange(64)])}",
                choice(categories),
                *[None] * 5,
                rng.moment(),
            )
            for i in range(80)
        ),
    }
    tables["raw_category_translation"].append(("unknown", "misc"))
    return {
        **tables,
        "arrival_log": _generate_arrival_log(rng, tables),
        "landing_records": tables["landing_records"]
        + _generate_conflicting_records(rng, tables, first_id=len(sources)),
    }


def _generate_arrival_log(rng: EdgeCaseGenerator, tables: dict[str, Rows]) -> Rows:
    """Generate zero to two log entries per item, payment and review, with noise in the other tables' key columns."""
    noise = {"order_item_id": 1, "payment_sequential": 1, "review_id": "r1"}
    return [
        {
            **noise,
            **dict(zip(RAW_TABLES[name].columns, row)),
            "source_name": name,
            "arrived_at": rng.moment(),
        }
        for name in ("raw_order_items", "raw_order_payments", "raw_order_reviews")
        for row in tables[name]
        for _ in range(rng.choice([0, 1, 1, 2]))
    ]


def _generate_conflicting_records(
    rng: EdgeCaseGenerator, tables: dict[str, Rows], first_id: int
) -> Rows:
    """Generate well-formed CSV records that fill gaps in the export or conflict with it and with each other."""
    order_ids = [row[0] for row in rng.sample(tables["raw_order_items"], 60)] + [
        f"d{i}" for i in range(20)
    ]
    rows = [
        ("raw_customers", ("c60", None, zip_code, "city", "AA"))
        for zip_code in range(2)
    ]
    rows.append(("raw_products", ("p60", *[None] * 6)))
    for order_id in rng.choices(order_ids, k=200):
        _, customer_id, status, purchase, *milestones = rng.order(
            order_id, rng.moment()
        )
        rows += [
            (
                "raw_orders",
                (
                    order_id,
                    customer_id,
                    status,
                    rng.sometimes(0.1, [None], purchase),
                    *milestones,
                    None,
                ),
            ),
            (
                "raw_order_items",
                (
                    rng.choice(order_ids),
                    rng.choice([None, 1, 2]),
                    "p0",
                    "s0",
                    rng.amount(),
                    None,
                ),
            ),
            (
                "raw_order_payments",
                (rng.choice(order_ids), rng.choice([None, -1, 1]), None, None, None),
            ),
        ]

    def format_field(value: object) -> str:
        return (
            ""
            if value is None
            else (
                f"{value:%Y-%m-%d %H:%M:%S}"
                if isinstance(value, datetime)
                else str(value)
            )
        )

    return [
        (i, name, "rivals.csv", ",".join(map(format_field, row)))
        for i, (name, row) in enumerate(rows, first_id)
    ]

"""Small input tables that cover the edge cases their data contracts allow.

All values are synthetic, including the names, numbers and malformed strings. Values are sampled
from small pools to produce many duplicate keys and ties, and each pool is skewed so that its
first value appears in over a third of the rows.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table
from tillstar.schema import RAW_COLUMNS, STANDARD_HEADER
from tillstar.sources.inputs import INPUT_SCHEMAS

BIG_ID = 2**62 + 1
EDGE_CASE_LABELS = [
    "Audio/Video",
    "audio/video",
    "",
    "~",
    "~x",
    " a=b%20 ",
    "Café Supplies",
    "{x}[*?]",
]
EDGE_CASE_LABELS += [
    "__HIVE_DEFAULT_PARTITION__",
    "007",
    "a+b\t\\",
    "📦",
    "￮",
    "~long",
    "long/" * 99,
]
ZIPS = ["01234", "1234", "", "99999", "12345\n", "55555"]
MEASURES = [2.0, 1.0, 0.0, -1.0, 0.004, 1.005, 50.0, 100.0, None, math.nan, math.inf]
AMOUNTS = [10.0, 0.0, -10.0, 0.005, 19.99, 1e-8, 1234567.89, 0.1, 0.2]
LOAD_TIMESTAMPS = [
    datetime(2020, 8, 1),
    datetime(2020, 8, 1, microsecond=1),
    datetime(2021, 3, 14, 2),
]

ID_STRINGS = [
    "12.7",
    "12.0",
    " 12 ",
    "-12.7",
    "+3",
    "1.25E1",
    "12-1",
    "",
    " ",
    "\t4",
    None,
]
ID_STRINGS += [
    str(BIG_ID),
    f"{BIG_ID}.9",
    "9223372036854775808",
    "NaN",
    "٣",
    "5\n",
    ".5",
    "5.",
]
NUMBER_STRINGS = [
    "10",
    "2.5",
    "0",
    "-1",
    "1e1",
    " 10 ",
    "9,99",
    "two",
    "1d",
    "Infinity",
    "",
    None,
]
DATE_STRINGS = [
    "10/1/2020",
    "01/05/2021",
    "2/29/2020",
    "2/30/2021",
    "2021-1-5",
    " 1/5/2021",
]
DATE_STRINGS += ["1/5/21", "13/1/2020", "1/5/2021 0:00", " ", None]
TOTAL_STRINGS = [
    "15",
    "15",
    "1.5E1",
    "15.0000004",
    "15.000002",
    "12",
    "#ERR",
    "1e999",
    None,
]


def write_empty_tables(folder: Path) -> str:
    for name in INPUT_SCHEMAS:
        pq.write_table(make_arrow_table(name, []), folder / f"{name}.parquet")
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int) -> str:
    for name, rows in _TestDataGenerator(seed).tables().items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


class _TestDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.days = [
            date(2019, 5, 1) + timedelta(self.random.randrange(425)) for _ in range(40)
        ]

    def pick(self, *pool):
        return pool[0] if self.random.random() < 1 / 3 else self.random.choice(pool)

    def tables(self) -> dict[str, list[dict]]:
        raw = [self.raw_row() for _ in range(400)]
        facts = [self.fact_row() for _ in range(300)]
        facts += [self.lone_line(day_offset) for day_offset in range(0, 425, 10)]
        feed = [self.feed_row() for _ in range(150)]
        feed += [self.feed_row() | row for row in facts[:20]]
        row_ids = self.random.sample(range(-(10**12), 10**12), len(feed))
        return {
            "raw_sales": raw + raw[:40] + raw[:1] * 200,
            "export_lines": self.export_lines(),
            "stored_orders": facts + facts[:30] + facts[:1] * 100,
            "cleaned_feed": [
                row | {"row_id": row_id} for row, row_id in zip(feed, row_ids)
            ],
            "stored_customers": self.versions("customer_id", self.customer),
            "stored_products": self.versions("item_id", self.product),
            "stored_locations": [
                self.place() | {"zip": zip_code} for zip_code in ZIPS[:4]
            ],
            "stored_dates": [
                self.calendar_row(day) for day in sorted(set(self.days[:30]))
            ],
        }

    def raw_row(self) -> dict:
        return dict.fromkeys(RAW_COLUMNS) | {
            "order_id": self.pick("1", *ID_STRINGS, *map(str, range(40))),
            "order_date": self.pick(*DATE_STRINGS),
            "status": self.pick("complete", "", " ", None, "Complete"),
            "item_id": self.pick("7", *ID_STRINGS),
            "sku": self.pick("A-b-1", 'say "hi", ok', "back\\", '"', "📦", "￮", None),
            "qty_ordered": self.pick(*NUMBER_STRINGS),
            "price": self.pick(*NUMBER_STRINGS),
            "value": self.pick("20", "20", " 20.0", "2e1", None),
            "discount_amount": "5",
            "total": self.pick(*TOTAL_STRINGS),
            "category": self.pick(*EDGE_CASE_LABELS, None),
            "payment_method": self.pick("card", " card ", "CARD", "card\t", " ", None),
            "cust_id": self.pick("5", "guest", *ID_STRINGS),
            "age": self.pick(*NUMBER_STRINGS),
            "customer_since": self.pick(*DATE_STRINGS),
            "state": self.pick("qa", " Qb ", "é", None),
            "zip": self.pick("01234", "1234", None, " "),
            "region": self.pick(*EDGE_CASE_LABELS, None),
        }

    def export_lines(self) -> list[dict]:
        standard_layout = list(zip(STANDARD_HEADER, RAW_COLUMNS))
        layouts = {
            "plain.csv": standard_layout,
            "_a b+c%41é#?.csv": [
                (header.upper(), column) for header, column in standard_layout
            ],
            "": standard_layout,
            "half._COPYING_": standard_layout,
            "turned.csv": standard_layout[::-1],
            "wide.csv": standard_layout
            + [("Note, free", "sku"), ("ZIP", "state"), ("Note, free", "zip")],
            "narrow.csv": standard_layout[:5] + [("Phone No.", "status")],
            "headless.csv": standard_layout,
            "blank_header.csv": [("", "status")],
        }
        rows = [
            {
                "file_name": "bare.csv",
                "line_no": 1,
                "line_text": ",".join(STANDARD_HEADER),
            }
        ]
        for file_name, layout in layouts.items():
            header = _format_csv_line(header for header, _ in layout)
            lines = [header, "", "  ", "\t", '"', '1,"', ",", header]
            for row in (
                self.raw_row() for _ in range(150 if file_name == "plain.csv" else 25)
            ):
                line = _format_csv_line(row[column] for _, column in layout).replace(
                    "\n", ""
                )
                lines.append(
                    self.pick(
                        line, line, line[: self.random.randrange(60)], line + ",x"
                    )
                )
            numbered_lines = list(enumerate(lines, 1))[file_name == "headless.csv" :]
            rows += [
                {"file_name": file_name, "line_no": n, "line_text": text}
                for n, text in numbered_lines
            ]
        self.random.shuffle(rows)
        return rows

    def fact_row(self) -> dict:
        return {
            "order_id": self.pick(BIG_ID, *range(-5, 60)),
            "order_date": self.pick(*self.days, None, None),
            "status": self.pick("complete", "canceled", "refunded", "", "Canceled"),
            "item_id": self.pick(*range(10), None, BIG_ID, -3),
            "customer_id": self.pick(*range(25), None, BIG_ID),
            "payment_method": self.pick("card", "wallet", "CARD", ""),
            "month": self.pick("Jul-2020", *EDGE_CASE_LABELS),
            "quantity": self.pick(*MEASURES),
            "free_products": self.pick(*MEASURES, 1e-15),
            "unit_price": self.pick(*MEASURES),
            "discount_percent": self.pick(*MEASURES),
            "discount_amount": self.pick(*AMOUNTS),
            "line_value": self.pick(*AMOUNTS),
            "total_amount": self.pick(*AMOUNTS),
        }

    def lone_line(self, day_offset: int) -> dict:
        """Build a single-line order, used to ensure that every period has orders starting in it."""
        order_date = date(2019, 5, 1) + timedelta(day_offset)
        return self.fact_row() | {
            "order_id": 100 + day_offset,
            "order_date": order_date,
        }

    def feed_row(self) -> dict:
        attributes = self.customer() | self.product() | self.place()
        return attributes | self.fact_row() | {"loaded_at": self.pick(*LOAD_TIMESTAMPS)}

    def customer(self) -> dict:
        since = self.pick(date(2018, 1, 15), date(2018, 1, 1), date(1500, 3, 3), None)
        base_attributes = {
            "customer_since": since,
            "customer_since_month": since and since.replace(day=1),
        }
        if self.random.random() < 0.7:
            return base_attributes | {"zip": ZIPS[0], "phone": "000-000-0000"}
        return base_attributes | {
            "age": self.pick(30.0, 39.9, 0.0, -1.0, 120.0, None, math.nan),
            "gender": self.pick("F", "f", ""),
            "email": self.pick(
                "", "a@shop.example", "A@shop.example", *map(str, range(20))
            ),
            "phone": self.pick("", *map(str, range(20))),
            "zip": self.pick(*ZIPS),
        }

    def product(self) -> dict:
        return {
            "sku": self.pick("A-b-1", "a-b-1", "", "12"),
            "category": self.pick(*EDGE_CASE_LABELS),
        }

    def place(self) -> dict:
        return {
            "state": self.pick("QA", "QB", ""),
            "region": self.pick(*EDGE_CASE_LABELS),
        }

    def versions(self, key_col: str, make_attributes) -> list[dict]:
        def generate_timestamp() -> datetime:
            midnight = datetime(
                2019, self.random.randint(4, 12), self.pick(*range(1, 29))
            )
            return midnight + timedelta(microseconds=self.pick(0, 1, -1, 10**10))

        version_keys = sorted(
            {
                (self.pick(*range(22), 30, BIG_ID), generate_timestamp())
                for _ in range(150)
            }
        )
        return [
            make_attributes()
            | {
                key_col: key,
                "valid_from": valid_from,
                "valid_to": self.pick(generate_timestamp(), None),
            }
            for key, valid_from in version_keys
        ]

    def calendar_row(self, day: date) -> dict:
        return {
            "date": day,
            "date_key": int(f"{day:%Y%m%d}"),
            "year": day.year,
            "quarter": f"Q{(day.month + 2) // 3}",
            "month": self.pick(f"{day:%B}", f"{day:%B}", "misfiled"),
            "day_of_week": f"{day:%A}",
            "is_weekend": day.weekday() >= 5,
        }


def _format_csv_line(fields) -> str:
    def quote_field(text: str) -> str:
        return '"' + text.replace('"', '""') + '"' if {",", '"'} & set(text) else text

    return ",".join(quote_field(field or "") for field in fields)

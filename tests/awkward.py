"""Generate small edge-case datasets that still conform to the dataset schemas.

All data is synthetic, and much of it is deliberately corrupted. Values have low cardinality to
produce duplicate keys and ties. Keys are also skewed: a single order line, order, customer and
product each account for a third of the rows.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table
from tillhouse import datasets
from tillhouse.plans.cleansing import CATEGORIES, SEGMENTS, SHIP_MODES
from tillhouse.schema import ORDER_COLUMNS, TEXT_COLUMNS

_EDGE_CASE_NAMES = [
    "Ada",
    "ADA",
    "ada\t",
    "",
    "Bo ",
    "ΟΔΟΣ",
    "οδοσ",
    "İz",
    "iz",
    "😀",
    "～",
    "a|b",
]
_AMOUNTS = [
    "0.0001",
    "1",
    "10",
    "10",
    "33.3333",
    "100",
    "2500.5",
    "99999999999999.9999",
]

_INVALID_VALUES = {
    "ship_date": [date(1, 1, 1), date(2199, 12, 31)],
    "order_date": [date(1500, 3, 1), date(9999, 12, 31)],
    "ship_mode": ["Drone", " Same Day", "Same Day  ", "same day"],
    "segment": ["", "CONSUMER", "Consumer\t"],
    "category": ["Toys", "furniture "],
    "sales": [Decimal(0), Decimal(-5)],
    "profit": [Decimal("99999999999999.9999")],
    "quantity": [0, -1],
    "discount": [Decimal("-0.01"), Decimal("1.01")],
}

_MALFORMED_VALUES = [
    "",
    "  ",
    "abc",
    "$12.5",
    "1.2E+3",
    "20%",
    "2/30/2023",
    "2016",
    "1\t",
    "٣",
    "9" * 600,
]

_MALFORMED_CSV_LINES = [
    "",
    "   ",
    "\t",
    "END OF FILE",
    '1,"never closed',
    '1,"closed" late,3',
    '"',
    "," * 20,
    "," * 21,
    ";".join(ORDER_COLUMNS),
    "\ufeff" + ",".join(ORDER_COLUMNS),
    ",".join(['""""'] * 21),
    ",".join([' "x', "\\", "#", "a\rb", "a\nb", "\0", '"a""b,c"'] * 3),
]


def write_datasets(folder: Path, size: int = 240, seed: int = 1) -> None:
    rng = random.Random(seed)
    lines = [_generate_valid_line(rng, row_id) for row_id in range(1, size + 1)]
    lines += [{**lines[i % 3], "row_id": -1 - i} for i in range(size // 40)]
    history = _generate_order_history(rng, lines)
    staged = _generate_staged_orders(rng, history + lines)
    tables = [
        (datasets.ORDER_LINES, lines),
        (datasets.ORDER_HISTORY, history),
        (datasets.STAGED_ORDERS, staged),
        (datasets.EXTRACT_LINES, _generate_extract_lines(rng, staged)),
    ]
    for dimension, dataset in datasets.STORED_DIMENSIONS.items():
        keys = rng.sample(range(1, 10 * size + 1), size // 8)
        members = lines[:10] + [_generate_valid_line(rng, 0) for _ in range(10)]
        tables.append(
            (dataset, [{**rng.choice(members), dimension.key: key} for key in keys])
        )
    for dataset, rows in tables:
        pq.write_table(
            make_arrow_table(dataset.schema, rows), folder / f"{dataset.name}.parquet"
        )


def _generate_skewed_key(rng, prefix, cardinality):
    return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"


def _generate_valid_line(rng, row_id):
    order_date = date(*map(rng.choice, ([2019, 2020, 2022], [1, 2, 6, 12], [1, 28])))
    sales = Decimal(rng.choice(_AMOUNTS))
    return {
        "row_id": row_id * 2**30,
        "order_id": _generate_skewed_key(rng, "O", 40),
        "order_date": order_date,
        "ship_date": order_date + timedelta(rng.choice([0, 1, 4, 27, 400])),
        "ship_mode": rng.choice(SHIP_MODES),
        "customer_id": _generate_skewed_key(rng, rng.choice("CCCc"), 60),
        "customer_name": rng.choice(_EDGE_CASE_NAMES),
        "segment": rng.choice(SEGMENTS),
        "country": rng.choice(["US", "US", ""]),
        "city": rng.choice(["Paris", "Åre"]),
        "state": rng.choice(["Texas", "texas"]),
        "postal_code": rng.choice([None, -1, 9, 10]),
        "region": rng.choice(["Central", "Central", "Central", "West"]),
        "product_id": _generate_skewed_key(rng, "P", 70),
        "category": rng.choice(CATEGORIES),
        "sub_category": rng.choice(["Chairs", "Paper", "Phones", "😀", ""]),
        "product_name": rng.choice(
            ["Chair, oak", 'Pad 8" wide', '"Téléphone"', "a\\", "", "7"]
        ),
        "sales": sales,
        "quantity": rng.choice([1, 2, 2**31 - 1]),
        "discount": Decimal(
            rng.choice(["0", "0.01", "0.2", "0.21", "0.4", "0.6", "0.61", "1"])
        ),
        "profit": round(
            sales * Decimal(rng.choice(["-1", "-0.12345", "0", "0.00005", "0.3"])), 4
        ),
    }


def _generate_order_history(rng, lines):
    versions = []
    for bronze_id in sorted(rng.sample(range(-5, 2**40), len(lines))):
        row = dict(rng.choice(lines + versions))
        if rng.random() < 0.6:
            row["row_id"] = int(_generate_skewed_key(rng, "", 50))
        if rng.random() < 0.3:
            invalid_column = rng.choice(list(_INVALID_VALUES))
            row[invalid_column] = rng.choice(_INVALID_VALUES[invalid_column])
        if rng.random() < 0.1:
            row[rng.choice(ORDER_COLUMNS[1:])] = None
        padded_column = rng.choice(TEXT_COLUMNS)
        if row[padded_column] is not None:
            row[padded_column] = rng.choice(["{}", "{}", "{} ", " {}"]).format(
                row[padded_column]
            )
        loaded_at = datetime(
            2025, rng.choice([1, 6, 7, 9]), 1, microsecond=rng.choice([0, 1])
        )
        versions.append({**row, "bronze_id": bronze_id, "bronze_load_date": loaded_at})
    return versions


def _generate_staged_orders(rng, source_rows):
    frequent_rows = rng.sample(source_rows, len(source_rows) // 8)
    rows = []
    for _ in source_rows:
        source_row = rng.choice(
            frequent_rows if frequent_rows and rng.random() < 0.6 else source_rows
        )
        row = {name: _spelling(rng, source_row[name]) for name in ORDER_COLUMNS}
        batch_no = rng.choice([-3, 0, 2, 7, 8])
        if batch_no in (0, 7) and rng.random() < 0.3:
            row[rng.choice(ORDER_COLUMNS)] = rng.choice(_MALFORMED_VALUES + [None])
        rows += [{**row, "batch_no": batch_no}] * rng.choice([1, 1, 1, 3])
    return rows


def _spelling(rng, value):
    if value is None or rng.random() < 0.9:
        return value if value is None else str(value)
    if isinstance(value, date):
        return f" {value.month}/{value.day}/{value.year:04}"
    if isinstance(value, Decimal):
        return f"{value:+.30f}1"
    return f"{value}  "


def _generate_extract_lines(rng, staged):
    def format_csv_field(text):
        if "," in text or text.startswith('"') or rng.random() < 0.1:
            return '"' + text.replace('"', '""') + '"'
        return text

    csv_lines = [
        ",".join(format_csv_field(row[name] or "") for name in ORDER_COLUMNS)
        for row in staged
    ]
    csv_lines += _MALFORMED_CSV_LINES[: len(csv_lines)]
    rng.shuffle(csv_lines)
    headers = ["", "\ufeffRow ID", '"unclosed']
    return [
        (file_id, line_no, text)
        for file_id, header in enumerate(headers)
        for line_no, text in enumerate(
            [header, *csv_lines[file_id :: len(headers)]], start=1
        )
    ]

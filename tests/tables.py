"""Builders for small input tables. All names, card numbers and malformed strings are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.columns import AMOUNT_COLUMNS, SOURCE_COLUMNS

_TEXT = pa.string()
_WHOLE = pa.int64()
_TIME = pa.timestamp("us")
_SOURCE_SCHEMA = {
    **dict.fromkeys(SOURCE_COLUMNS, _TEXT),
    **dict.fromkeys(("quantity", *AMOUNT_COLUMNS), pa.float64()),
    "customer_id": _WHOLE,
    "transaction_date": _TIME,
    "loyalty_points": _WHOLE,
}
SCHEMAS = {
    "grocery_transactions": _SOURCE_SCHEMA,
    "raw_grocery_transactions": {
        **_SOURCE_SCHEMA,
        "_ingested_at": _TIME,
        "_source_file": _TEXT,
        "ingestion_date": pa.date32(),
    },
    "untyped_transactions": {"row_id": _WHOLE, **dict.fromkeys(SOURCE_COLUMNS, _TEXT)},
    "export_files": {"file_id": _WHOLE, "file_name": _TEXT, "json_text": _TEXT},
    "export_records": {"record_id": _WHOLE, "file_name": _TEXT, "json_text": _TEXT},
    "loyalty_history": {
        "customer_id": _WHOLE,
        "loyalty_points": _WHOLE,
        "scd_id": _TEXT,
        **dict.fromkeys(("updated_at", "valid_from", "valid_to"), _TIME),
    },
    "loyalty_snapshots": {
        "customer_id": _WHOLE,
        "loyalty_points": _WHOLE,
        "snapshot_at": _TIME,
    },
    "ingest_specs": {
        "step_no": _WHOLE,
        "src": _TEXT,
        "dest": _TEXT,
        "partition_col": _TEXT,
    },
}


def at(text: str | None) -> datetime | None:
    return None if text is None else datetime.fromisoformat(text)


def line(**overrides) -> dict:
    """Build a default source row with the given overrides. Timestamps may be ISO strings."""
    row = {
        "transaction_id": "r1",
        "customer_id": 1,
        "store_name": "green plaza",
        "transaction_date": "2025-01-01 09:00",
        "aisle": "produce",
        "product_name": "onions",
        "quantity": 1.0,
        "unit_price": 2.0,
        "total_amount": 2.0,
        "discount_amount": 0.0,
        "final_amount": 2.0,
        "loyalty_points": 1,
    } | overrides
    if isinstance(row["transaction_date"], str):
        row["transaction_date"] = at(row["transaction_date"])
    return row


def _parse_edge_case_line(text: str) -> dict:
    parsers = {_WHOLE: int, pa.float64(): float}
    cells = (cell.strip() for cell in text.split("|"))
    return line(
        **{
            name: parsers.get(_SOURCE_SCHEMA[name], str)(cell) if cell else None
            for name, cell in zip(SOURCE_COLUMNS, cells, strict=True)
        }
    )


# One line item per star schema rule. Empty cells are null, and t11 has the same key as t01.
_EDGE_CASE_TABLE = """
t01|1|green plaza|2025-01-01 09:00:00|produce      |onions        |2  |1.5 |3   |.5|2.5 |10
t02|1|GREEN PLAZA|2025-01-02 09:00:00|PRODUCE      |ONIONS        |1  |1   |1   |0 |1   |20
t03|2|Green Plaza|2025-01-02 23:59:59|Produce      |Onions        |1  |1.01|1.01|0 |1.01|5
t04|2|joe's mart |2025-01-03 00:00:00|health&beauty|sugar-free gum|2.5|2   |5   |5 |0   |
t05|3|joe's mart |2025-01-03 10:00:00|canned goods |onions        |1  |4   |4   |5 |-1  |7
t06|4|           |2025-01-03 10:00:00|produce      |onions        |1  |2   |2   |0 |2   |8
t07| |green plaza|2025-01-03 11:00:00|produce      |onions        |1  |2   |2   |0 |2   |9
t08|5|green plaza|2025-01-03 12:00:00|             |milk          |1  |3   |3   |0 |3   |1
t09|5|green plaza|2025-01-03 12:00:00|dairy        |              |1  |3   |3   |0 |3   |2
t10|6|green plaza|                   |dairy        |milk          |1  |3   |3   |0 |3   |3
t11|1|green plaza|2025-01-01 09:00:00|produce      |onions        |4  |1.5 |6   |0 |6   |11
t12|6|green plaza|2025-01-04 08:00:00|dairy        |milk          |1  |3.5 |3.5 |  |    |4
"""
EDGE_CASE_LINES = [
    _parse_edge_case_line(text) for text in _EDGE_CASE_TABLE.strip().splitlines()
]


def load(ingested_at: str | datetime, *line_items: dict) -> list[dict]:
    """Add ingestion metadata to source rows to form one batch of the raw table."""
    timestamp = at(str(ingested_at))
    metadata = {
        "_ingested_at": timestamp,
        "_source_file": "test",
        "ingestion_date": timestamp.date(),
    }
    return [row | metadata for row in line_items]


def version(customer_id, points, valid_from, valid_to=None) -> dict:
    """Build an SCD Type 2 row for ``loyalty_history``."""
    start = at(str(valid_from))
    end = valid_to and at(str(valid_to))
    row = (customer_id, points, f"{customer_id}@{start}", start, start, end)
    return dict(zip(SCHEMAS["loyalty_history"], row, strict=True))


def snapshot(snapshot_at: str | datetime, *balances: tuple) -> list[dict]:
    """Build the rows of one snapshot from ``(customer_id, loyalty_points)`` pairs."""
    timestamp = at(str(snapshot_at))
    return [
        {"customer_id": c, "loyalty_points": p, "snapshot_at": timestamp}
        for c, p in balances
    ]


def exports(id_column: str, json_texts: list[str | None]) -> list[dict]:
    """Build ``export_files`` or ``export_records`` rows from JSON strings."""
    return [
        {id_column: i, "file_name": f"till-{i % 3}.json", "json_text": text}
        for i, text in enumerate(json_texts)
    ]


def create_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    arrow_table = _to_arrow_table(table_name, rows)
    schema = from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    return spark.createDataFrame(arrow_table, schema)


def append_parquet_files(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table under ``data_dir`` and return that directory."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all input tables from a few edge-case values to force ties, nulls and duplicates."""
    rng = random.Random(seed)
    line_items = _generate_line_items(rng)
    ingestion_times = (
        "2025-02-05 02:00",
        "2025-02-05 14:00",
        "2025-03-16 23:59:59.999999",
        "2025-03-17",
    )
    raw_rows = [
        row
        for timestamp in (*ingestion_times, "2025-03-20 02:00")
        for row in load(
            timestamp,
            *(
                _apply_random_correction(rng, row)
                for row in rng.choices(line_items, k=350)
            ),
        )
    ]
    run_times = [at("2025-02-01") + timedelta(hours=12 * n) for n in range(24)]
    return {
        "grocery_transactions": [
            *(
                _apply_random_correction(rng, row)
                for row in rng.choices(line_items, k=1200)
            ),
            line(customer_id=99, store_name="new-town", product_name="leeks"),
            line(
                customer_id=99, store_name="NEW-TOWN", product_name="kale", aisle=None
            ),
        ],
        "raw_grocery_transactions": raw_rows + raw_rows[:40],
        "untyped_transactions": _generate_string_rows(rng),
        "export_files": exports("file_id", _generate_json_documents(rng)),
        "export_records": exports("record_id", _generate_json_records(rng)),
        "loyalty_history": [
            version(
                rng.choice(_CUSTOMERS),
                rng.choice((None, 0, 5, 9)),
                rng.choice(run_times),
                rng.choice([*run_times, None, None]),
            )
            for _ in range(120)
        ],
        "loyalty_snapshots": [
            row
            for timestamp in (
                "2025-02-03",
                "2025-02-28 23:00",
                "2025-03-01",
                "2025-03-01 06:00:00.5",
            )
            for row in snapshot(
                timestamp,
                *(
                    (rng.choice(_CUSTOMERS), rng.choice((None, 5, 9)))
                    for _ in range(16)
                ),
            )
        ],
        "ingest_specs": [
            dict(zip(SCHEMAS["ingest_specs"], spec, strict=True))
            for spec in (
                (30, "loyalty_history", "Raw History!", None),
                (10, "loyalty_history", "Raw History!", "valid_to"),
                (20, "loyalty_snapshots", "raw history!", "_ingested_at"),
                (40, "loyalty_history", "Raw History!", "ingestion_date"),
                (50, None, None, None),
            )
        ],
    }


_CUSTOMERS = (None, -3, 0, *range(1, 10), 2**62, *[7] * 6)
_STORES = (
    None,
    "",
    "joe's ÉCO-mart",
    "JOE'S éco-MART",
    "green plaza",
    "green\tplaza ",
    "🛒 24/7",
)
_AISLES = (None, "", "produce", "PRODUCE", "health&beauty", "dairy case")
_PRODUCTS = (
    None,
    "",
    " ",
    "7UP",
    "onions",
    "ONIONS",
    "onion",
    "weißbrot",
    "￮кефир",
    "🍵",
)
_MONEY_VALUES = (
    None,
    -0.0,
    0.0,
    0.005,
    0.1 + 0.2,
    0.3,
    1.005,
    2.5,
    2.5,
    4.123456789,
    19.99,
    250.0,
    -1.0,
)
_DAYS = (
    "2024-12-30",
    "2025-01-06",
    "2025-01-20",
    "2025-02-02",
    "2025-02-03",
    "2025-02-09",
)
_TIMES_OF_DAY = (
    "00:00:00",
    "00:30:00",
    "01:00:00.000001",
    "12:00:00.25",
    "23:59:59.999999",
)


def _generate_line_items(rng: random.Random) -> list[dict]:
    days = (*_DAYS, "2025-02-10", "2025-02-24", "2025-03-10")
    line_items = []
    for i in range(150):
        transaction = {
            "transaction_id": rng.choice((None, *[f"r{i % 120}"] * 9)),
            "customer_id": rng.choice(_CUSTOMERS),
            "store_name": rng.choice(_STORES),
            "transaction_date": rng.choice(
                (None, *(f"{d} {rng.choice(_TIMES_OF_DAY)}" for d in days))
            ),
        }
        for _ in range(rng.choice((1, 2, 5, 14))):
            product = {
                "aisle": rng.choice(_AISLES),
                "product_name": rng.choice(_PRODUCTS),
            }
            line_items.append(line(**transaction, **product, **_generate_measures(rng)))
    return line_items


def _generate_measures(rng: random.Random) -> dict:
    return {
        "quantity": rng.choice(
            (None, -2.5, 0.0, 0.49999999999999994, 1.0, 1.0, 2.5, 3.0)
        ),
        **{name: rng.choice(_MONEY_VALUES) for name in AMOUNT_COLUMNS},
        "loyalty_points": rng.choice((None, -1, 0, 4, 11)),
    }


def _apply_random_correction(rng: random.Random, row: dict) -> dict:
    return row | dict(
        rng.sample(list(_generate_measures(rng).items()), rng.choice((0, 0, 0, 1, 2)))
    )


def _generate_string_rows(rng: random.Random) -> list[dict]:
    numbers = (
        None,
        "",
        " ",
        "2.5",
        "-2.5",
        "+007",
        " 3 ",
        "\t3",
        "3\n",
        "1e3",
        ".5",
        "5.",
        "1,5",
    )
    numbers += (
        "0.0000000005",
        "9223372036854775807.4",
        "9223372036854775807.5",
        "9" * 30,
        "٣",
    )
    timestamps = (
        None,
        "",
        "2024-02-29",
        "2025-02-29",
        "2025-1-1",
        "2025-01-01Z",
        "2025-01-01 24:00:00",
    )
    timestamps += (
        "2025-01-01T00:10:00.5+05:30",
        " 2025-12-31 23:59:59.999999-08:00 ",
        "01/02/2025",
    )
    timestamps += (
        "2025-03-09 02:30:00Z",
        "2025-01-01 10:00:60",
        "2025-01-01 10:00:00.1234567",
    )
    ids = (None, "", "71", " 71.0 ", "71.00", "-71.0", "C-71.0", "007.0")
    return [
        line(**{name: rng.choice(numbers) for name in _generate_measures(rng)})
        | {
            "row_id": n,
            "customer_id": rng.choice(ids),
            "transaction_date": rng.choice(timestamps),
        }
        for n in range(150)
    ]


def _generate_json_object(rng: random.Random, n_mutations: int) -> str:
    record = {name: json.dumps(value, default=str) for name, value in line().items()}
    values = (
        "null",
        "7.0",
        "7.5",
        "1e2",
        "-4",
        '"7"',
        '"\\u00e9\\n"',
        "true",
        "[1]",
        '{"a":1}',
    )
    for _ in range(n_mutations):
        name = rng.choice((*SOURCE_COLUMNS, "Aisle", "till no."))
        record[name] = rng.choice((*values, "9223372036854775808", None))
    return (
        "{"
        + ", ".join(f'"{name}": {text}' for name, text in record.items() if text)
        + "}"
    )


def _generate_json_records(rng: random.Random) -> list[str | None]:
    malformed = [
        None,
        "",
        " ",
        "null",
        "42",
        '"{}"',
        "[{}]",
        '{"aisle": "x"',
        "{} {}",
        "{'a': 1}",
    ]
    return [
        *malformed,
        "{}",
        " {}\n",
        *(_generate_json_object(rng, n % 4) for n in range(120)),
    ]


def _generate_json_documents(rng: random.Random) -> list[str | None]:
    malformed = [
        None,
        "",
        "{}",
        "[1]",
        "[null]",
        '["{}"]',
        "[{}, []]",
        "[{}",
        "[{}] x",
        "[{}],[{}]",
    ]
    arrays = (
        "["
        + ",\n  ".join(_generate_json_object(rng, n % 3) for _ in range(1 + n % 4))
        + "]"
        for n in range(50)
    )
    return [*malformed, "[]", "\n[ ]", "[{}]", *arrays]


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name]))

"""Builders for small test inputs. All sales, addresses and malformed lines are synthetic."""

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedbook.functions.sales import records_to_sales
from deedbook.schema import RECORD_COLUMNS, RECORD_SCHEMA
from deedbook.sources.datasets import DATASET_SCHEMAS, dataset_path

DEFAULT_RECORD = {
    "transaction_id": "T1",
    "price": 100_000,
    "date_of_transfer": datetime(2024, 1, 5),
    "postcode": "AA1 1AA",
    "property_type": "T",
    "new_build": "N",
    "duration": "F",
    "paon": "1",
    "saon": "",
    "street": "ASH ROAD",
    "locality": "",
    "town": "ALTON",
    "district": "NORTH",
    "county": "UPSHIRE",
    "ppd_category": "A",
    "record_status": "A",
}
# This local time does not exist in the test session's time zone (daylight saving gap).
DST_GAP_TIMESTAMP = datetime(2024, 3, 31, 1, 30)
EDGE_CASE_NAMES = [
    None,
    "",
    "North",
    "NORTH ",
    " NORTH",
    'A "B", C',
    "TŴR",
    "TŴR",
    "NULL",
    "a\\",
    "\U0001f3e0",
]


def record(**fields) -> dict:
    return DEFAULT_RECORD | fields


def make_change(change_id: int, month: int, status: str | None, **fields) -> dict:
    published_at = datetime(2026, month, 28, 11)
    return {
        "change_id": change_id,
        "published_at": published_at,
        **record(record_status=status, **fields),
    }


def to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession,
    rows: Iterable[Mapping],
    schema: StructType | str = RECORD_SCHEMA,
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def make_sales_df(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    return records_to_sales(make_df(spark, records))


def generate_records(spark: SparkSession, count: int, **fields: str) -> DataFrame:
    """Generate default records with unique ids, overriding `fields` with SQL expressions over the row index `id`."""
    indexed_df = make_df(spark, [record()]).selectExpr(
        "*", f"explode(sequence(0, {count - 1})) AS id"
    )
    fields = {"transaction_id": "concat('T', id)"} | fields
    return indexed_df.withColumns({name: expr(sql) for name, sql in fields.items()}).to(
        RECORD_SCHEMA
    )


def records_to_tuples(records: Iterable[Mapping]) -> list[tuple]:
    return [tuple(row[name] for name in RECORD_COLUMNS) for row in records]


def reference_apply_changes(history: list[dict], changes: list[dict]) -> list[dict]:
    """Return the records after applying each valid change in (`published_at`, `change_id`) order."""
    for change in sorted(
        changes, key=lambda row: (row["published_at"], row["change_id"])
    ):
        transaction_id, status = change["transaction_id"], change["record_status"]
        if transaction_id is not None and status in ("A", "C", "D"):
            other_rows = [
                row for row in history if row["transaction_id"] != transaction_id
            ]
            history = other_rows if status == "D" else [*other_rows, change]
    return history


def csv_line(fields: Mapping, quote_all: bool = True) -> str:
    def format_field(value) -> str:
        if value is None:
            return ""
        text = f"{value:%Y-%m-%d %H:%M}" if isinstance(value, datetime) else str(value)
        needs_quotes = quote_all or text == "" or "," in text or '"' in text
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(format_field(fields[name]) for name in RECORD_COLUMNS)


def write_extracts(folder: Path, files: Mapping[str, Iterable[Mapping | str]]) -> str:
    """Write CSV files from records or raw lines and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        text = "".join(
            f"{line if isinstance(line, str) else csv_line(line)}\n" for line in lines
        )
        (folder / name).write_text(text, encoding="utf-8")
    return str(folder)


def write_data_folder(folder: Path, **datasets: list[Mapping]) -> str:
    """Write each dataset as two Parquet files (empty if not provided) and return the folder path."""
    for name, schema in DATASET_SCHEMAS.items():
        rows = datasets.get(name, [])
        path = Path(dataset_path(str(folder), name))
        path.mkdir(parents=True)
        for index, part in enumerate((rows[: len(rows) // 2], rows[len(rows) // 2 :])):
            pq.write_table(to_arrow_table(part, schema), path / f"part-{index}.parquet")
    return str(folder)


def make_edge_case_records(count: int, seed: int) -> list[dict]:
    """Generate records with nulls, ties, duplicates and edge-case strings. About a third share one address and id."""
    rng = random.Random(seed)

    def biased_choice(common_values: list, edge_cases: list):
        return rng.choice(common_values if rng.random() < 0.8 else edge_cases)

    def make_random_record() -> dict:
        day = datetime(2022, 1, 1) + timedelta(days=rng.randrange(4 * 365))
        sale = {
            "price": biased_choice(
                [rng.randrange(10, 90) * 5000],
                [None, 0, -7, 1000, 1001, 1_200_000, 1_200_001, 2**33],
            ),
            "date_of_transfer": biased_choice(
                [day], [None, DST_GAP_TIMESTAMP, datetime(2019, 12, 31, 23, 59)]
            ),
            "property_type": biased_choice(list("DSTFO"), [None, "", "X", "o"]),
            "new_build": biased_choice(list("YNN"), [None, "", "y"]),
            "duration": biased_choice(list("FFL"), [None, "U", "l"]),
            "record_status": biased_choice(["A"], [None, "C", "D"]),
        }
        if rng.random() < 1 / 3:
            return record(**sale)
        return record(
            **sale,
            transaction_id=biased_choice(
                [f"T{rng.randrange(count)}"], [None, "", "t1"]
            ),
            postcode=biased_choice(
                ["AA1 1AA", "AA2 3CC", "BB10 4DD"],
                [None, "", " AA1 1AA", "AA1 1AA", "AA2\t3CC"],
            ),
            paon=biased_choice([str(rng.randrange(12))], EDGE_CASE_NAMES),
            saon=biased_choice(["", "FLAT 1"], [None, "NULL", "PLOT " * 1000]),
            street=biased_choice(["ASH ROAD"], [None, "", "Ash Rd"]),
            town=biased_choice(["ALTON", "BRAY"], EDGE_CASE_NAMES),
            district=rng.choice(["SOUTH", *EDGE_CASE_NAMES]),
            county=rng.choice(["UPSHIRE", "DOWNSHIRE", None, "", "Upshire"]),
        )

    records = [make_random_record() for _ in range(count)]
    null_price_records = [
        record(price=None, district="UNPRICED", county="UNPRICED", property_type="Z")
    ] * 15
    return records + rng.choices(records, k=count // 10) + null_price_records


def make_edge_case_changes(count: int, seed: int) -> list[dict]:
    """Generate change records in random order, including invalid and duplicate ones."""
    rng = random.Random(seed)
    changes = [
        make_change(change_id, rng.randint(1, 12), rng.choice([*"AACCCDD", "a", None]))
        | {name: value for name, value in fields.items() if name != "record_status"}
        for change_id, fields in enumerate(make_edge_case_records(count, seed))
    ]
    changes += rng.choices(changes, k=count // 5)
    rng.shuffle(changes)
    return changes


def make_edge_case_datasets() -> dict[str, list[dict]]:
    history = make_edge_case_records(500, seed=1)
    recent = [
        row
        for row in history
        if row["date_of_transfer"] is None or row["date_of_transfer"].year == 2025
    ]
    corrected = [row | {"price": 123_456, "town": None} for row in recent[:25]]
    added = [
        record(transaction_id=f"N{day}", date_of_transfer=datetime(2026, 2, day))
        for day in range(1, 5)
    ]
    valid_line = csv_line(record())
    files = {
        "quoted.csv": ["", *map(csv_line, make_edge_case_records(300, seed=2))],
        "bare.csv": [
            csv_line(row, quote_all=False)
            for row in make_edge_case_records(100, seed=3)
        ],
        "Blank.csv": ["", ""],
        "long code.csv": [valid_line, csv_line(record(duration="FH"))],
        "bad date.csv": [
            valid_line,
            csv_line(record(date_of_transfer="2023-02-29 00:00")),
        ],
        "bröken.csv": [
            valid_line,
            valid_line[:-1],
            valid_line + ",",
            valid_line[:-1],
            " ",
            csv_line(record(price="1e3")),
        ],
    }
    lines = [
        {"file_name": name, "line": line}
        for name, content in files.items()
        for line in content
    ]
    filters = [
        {},
        {},
        {"property_type": "T"},
        {"property_type": ""},
        {"district": "north"},
        {"district": "NORTH ", "county": "UPSHIRE"},
        {"postcode_area": "AA1", "date_from": date(2024, 3, 31)},
        {"date_to": date(2019, 12, 31)},
        {"date_from": date(2025, 1, 1), "date_to": date(2024, 1, 1)},
        {
            "property_type": "F",
            "district": "NORTH",
            "county": "UPSHIRE",
            "postcode_area": "AA1",
        },
    ]
    return {
        "transfers": history,
        "reissued_transfers": recent[35:] + corrected + added,
        "transfer_changes": make_edge_case_changes(200, seed=4),
        "extract_lines": [{"line_id": 3 * i, **line} for i, line in enumerate(lines)],
        "saved_filters": [
            {"filter_id": filter_id, **criteria}
            for filter_id, criteria in enumerate(filters)
        ],
    }

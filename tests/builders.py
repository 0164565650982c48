"""Builders for small test documents, tables and DataFrames. All data is synthetic."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reviewmart import schemas

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

INPUT_TABLES = {
    **{source.landed_table: source.columns for source in schemas.SOURCES},
    **{f"{source.name}_lines": schemas.LINE_COLUMNS for source in schemas.SOURCES},
    **{
        f"{source.name}_feed": {**schemas.CHANGE_COLUMNS, **source.columns}
        for source in schemas.JSON_SOURCES
    },
    "delete_feed": schemas.DELETE_COLUMNS,
}


def business(business_id: str | None, **overrides: object) -> dict:
    defaults = {
        "name": "Inn",
        "city": "Alm",
        "state": "AA",
        "stars": 4.0,
        "categories": "Food",
    }
    return {
        "business_id": business_id,
        "review_count": 10,
        "is_open": 1,
        **defaults,
        **overrides,
    }


def review(review_id: str | None, **overrides: object) -> dict:
    defaults = {
        "user_id": "u1",
        "business_id": "b1",
        "stars": 4.0,
        "text": "Fine.",
        "useful": 1,
    }
    return {
        "review_id": review_id,
        "date": "2021-03-04 12:00:00",
        **defaults,
        **overrides,
    }


def user(user_id: str | None, **overrides: object) -> dict:
    defaults = {
        "name": "Kim",
        "member_since": "2021-01-02",
        "friends": "None",
        "elite": "",
    }
    return {"user_id": user_id, "review_count": 3, **defaults, **overrides}


def state(
    abbreviation: str | None, region: str | None, name: str | None = "A state"
) -> dict:
    return {"name": name, "abbreviation": abbreviation, "region": region}


def change(
    change_id: int, changed_at: str, document: dict, arrived_at: str | None = None
) -> dict:
    changed, arrived = map(
        datetime.fromisoformat, (changed_at, arrived_at or changed_at)
    )
    return {
        "change_id": change_id,
        "changed_at": changed,
        "arrived_at": arrived,
        **document,
    }


def _to_arrow(columns: Mapping[str, str], rows: Iterable[dict | tuple]) -> pa.Table:
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, columns: str | Mapping[str, str], rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame. ``columns`` is a mapping or a "name type, name type" DDL string."""
    if isinstance(columns, str):
        columns = dict(column.split() for column in columns.split(", "))
    schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    return spark.createDataFrame(_to_arrow(columns, rows), schema)


def write_rows(
    path: Path, columns: Mapping[str, str], rows: Iterable[dict | tuple]
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow(columns, rows), path)


def write_tables(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    assert set(tables) <= set(INPUT_TABLES)
    for name, columns in INPUT_TABLES.items():
        write_rows(data_dir / f"{name}.parquet", columns, tables.get(name, []))
    return str(data_dir)


def data_files(directory: str) -> set[str]:
    """List Parquet files under a directory recursively. Each write produces new file names."""
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("*.parquet")
    }

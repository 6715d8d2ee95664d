"""Helpers for building source tables from dictionaries. Omitted columns default to null."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from floortally.sources.schemas import SCHEMAS

DAY = date(2021, 6, 18)
NOON = datetime(2021, 6, 18, 12)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[table_name])
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }
    assert all(row.keys() <= set(schema.names) for row in rows)
    typed_rows = [
        {
            k: Decimal(str(v)) if k in decimal_columns and v is not None else v
            for k, v in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write every source table as Parquet and return the folder path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_date_fields(day: date) -> dict:
    """Return the date fields for a meter, shift or redemption row."""
    return {"year": day.year, "month": day.month, "day": day.day}


def session(ratingid: int, starttime: datetime = NOON, **changes) -> dict:
    """Build a rating row, by default a closed 10-minute session for card 1 on machine 10 recorded on its start date."""
    return {
        "ratingid": ratingid,
        "provider_abbr": "A",
        "yyyyinserted": starttime.year,
        "mminserted": starttime.month,
        "ddinserted": starttime.day,
        "ptnid": 1,
        "devid": 10,
        "devtypid": 1,
        "gameid": "1001",
        "status": "CLOSED",
        "timeondevsec": 600,
        "cashbuyin": 100,
        "totbuyin": 100,
        "totwalkwith": 40,
        "starttime": starttime,
        "loadtime": starttime,
    } | changes

"""Declared schemas of the source tables.

No table has a guaranteed primary key: rows and IDs may be duplicated, and almost every column may be null.
"""

from collections.abc import Mapping

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
AMOUNT = DecimalType(18, 2)
TIME = TimestampNTZType()

FACTS = ("ratings", "device_days", "table_shifts", "patron_days", "signups")
DIMENSIONS = ("devices", "zones", "patrons")


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source or has the wrong type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SCHEMAS: Mapping[str, StructType] = {
    # One row per tracked play session event; corrections and voids add rows for the same session.
    "ratings": _build_schema(
        ratingid=LONG,
        provider_abbr=TEXT,
        yyyyinserted=INT,
        mminserted=INT,
        ddinserted=INT,
        ptnid=LONG,
        devid=LONG,
        devtypid=INT,
        gameid=TEXT,
        status=TEXT,
        timeondevsec=LONG,
        cashbuyin=AMOUNT,
        totbuyin=AMOUNT,
        totwalkwith=AMOUNT,
        starttime=TIME,
        loadtime=TIME,
    ),
    # Daily meter readings per machine.
    "device_days": _build_schema(
        provider_abbr=TEXT,
        _property_code=TEXT,
        year=INT,
        month=INT,
        day=INT,
        devid=LONG,
        assetnum=LONG,
        playcnt=LONG,
        coininamt=AMOUNT,
        coinoutamt=AMOUNT,
        metjp=AMOUNT,
        estcashdrop=AMOUNT,
        loadtime=TIME,
    ),
    # Counts per gaming table and shift.
    "table_shifts": _build_schema(
        provider_abbr=TEXT,
        year=INT,
        month=INT,
        day=INT,
        gameid=TEXT,
        posteddrop=AMOUNT,
        tbl_audit_adj=AMOUNT,
        marker=AMOUNT,
        marker_adj=AMOUNT,
        closer=AMOUNT,
        closer_adj=AMOUNT,
        opener=AMOUNT,
        opener_adj=AMOUNT,
        credit=AMOUNT,
        credit_adj=AMOUNT,
        fill=AMOUNT,
        fill_adj=AMOUNT,
        tbljp=AMOUNT,
        tbljp_adj=AMOUNT,
        posteddrop_other=AMOUNT,
        posteddrop_other_adj=AMOUNT,
        devid=LONG,
        shiftnum=INT,
        loadtime=TIME,
    ),
    # Daily free-play redemptions per patron.
    "patron_days": _build_schema(
        provider_abbr=TEXT,
        year=INT,
        month=INT,
        day=INT,
        gstid=TEXT,
        eprused=AMOUNT,
        noncashableused=AMOUNT,
        ptnid=LONG,
        loadtime=TIME,
    ),
    # Loyalty program signups.
    "signups": _build_schema(
        provider_abbr=TEXT, ptnid=LONG, lastname=TEXT, anndate=TIME, loadtime=TIME
    ),
    # Loyalty accounts and the accounts they were merged into.
    "patrons": _build_schema(ptnid=LONG, lastname=TEXT, mergedto=LONG),
    # Machines and their current zones. Excludes gaming tables.
    "devices": _build_schema(devid=LONG, zoneid=LONG),
    # Zone assignment history per machine, including the initial installation.
    "device_moves": _build_schema(
        devid=LONG, zoneid=LONG, movetime=TIME, loadtime=TIME
    ),
    # Floor zones.
    "zones": _build_schema(zoneid=LONG, zonename=TEXT),
    # One row per patron and free-play campaign, covering both the treatment and holdout groups.
    "offers": _build_schema(
        offerid=LONG,
        ptnid=LONG,
        year=INT,
        month=INT,
        day=INT,
        amount=AMOUNT,
        arm=TEXT,
        loadtime=TIME,
    ),
}

# Columns the daily report does not read. They are optional for sites that only run the report.
NON_REPORT_COLUMNS: Mapping[str, tuple[str, ...]] = {
    "ratings": ("ratingid", "starttime", "loadtime"),
    "device_days": ("loadtime",),
    "table_shifts": ("devid", "shiftnum", "loadtime"),
    "patron_days": ("ptnid", "loadtime"),
    "signups": ("loadtime",),
    "patrons": ("mergedto",),
}


def report_schema(name: str, pooled: bool = False) -> StructType:
    """Return the subset of a table's schema that the daily report reads. ``pooled`` selects the property key."""
    excluded_columns = (
        *NON_REPORT_COLUMNS.get(name, ()),
        "provider_abbr" if pooled else "_property_code",
    )
    return StructType(
        [field for field in SCHEMAS[name] if field.name not in excluded_columns]
    )


def record_columns(name: str) -> list[str]:
    """Return the columns that identify duplicate records: all except ``loadtime``."""
    return [column for column in SCHEMAS[name].names if column != "loadtime"]


def check_schema(
    source: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise a single ``SchemaError`` listing all missing columns and type mismatches. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} ({expected_type}) is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, expected {expected_type}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")

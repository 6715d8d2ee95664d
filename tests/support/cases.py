"""Small, hand-computed test cases for the built-in queries. All names and amounts are fictional."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from floortally.functions.formulas import TABLE_WIN
from tests.support.tables import DAY, NOON, make_date_fields

MAY, JUNE, JULY = (date(2021, month, 1) for month in (5, 6, 7))

# Machines 10 and 12 are slots and 11 is a hybrid. Machine 12 and patron 2 have duplicate rows.
DIMENSIONS = {
    "zones": [{"zoneid": 1, "zonename": "MAIN"}, {"zoneid": 2, "zonename": "WT"}],
    "devices": [
        {"devid": devid, "zoneid": zone}
        for devid, zone in ((10, 1), (11, 2), (12, 1), (12, 1))
    ],
    "patrons": [
        {"ptnid": ptnid, "lastname": "Refused" if ptnid == 99 else "Ames"}
        for ptnid in (*range(30), 2, 99)
    ],
}


@dataclass(frozen=True)
class QueryCase:
    """A query's input tables, in addition to the default dimensions, and its expected rows for selected columns."""

    query: str
    point: str
    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def at(seconds: float = 0, days: int = 0) -> datetime:
    return NOON + timedelta(days=days, seconds=seconds)


def make_meter_reading(gaming_day: date = DAY, **changes) -> dict:
    """Build a daily meter reading, by default for machine 10 with a coin-in of 100 and no payouts."""
    amounts = {"coininamt": 100, "coinoutamt": 0, "metjp": 0}
    defaults = {
        "provider_abbr": "A",
        "devid": 10,
        "assetnum": 1,
        "playcnt": 1,
        "loadtime": NOON,
    }
    return defaults | make_date_fields(gaming_day) | amounts | changes


def shift(gaming_day: date = DAY, **changes) -> dict:
    """Build a table shift row, by default for shift 1 at table 50 with all table win inputs set to zero."""
    defaults = {
        "provider_abbr": "A",
        "devid": 50,
        "shiftnum": 1,
        "gameid": "1001",
        "loadtime": NOON,
    }
    return (
        defaults
        | make_date_fields(gaming_day)
        | dict.fromkeys(TABLE_WIN.columns, 0)
        | changes
    )


def redemption(gaming_day: date = DAY, **changes) -> dict:
    """Build a redemption row, by default for card 1 with points worth 1 and a non-cashable credit of 5."""
    amounts = {"gstid": "43", "eprused": 800, "noncashableused": 5}
    return (
        {"provider_abbr": "A", "ptnid": 1, "loadtime": NOON}
        | make_date_fields(gaming_day)
        | amounts
        | changes
    )


def move(devid: int, zoneid: int | None, movetime: datetime) -> dict:
    return {
        "devid": devid,
        "zoneid": zoneid,
        "movetime": movetime,
        "loadtime": movetime,
    }

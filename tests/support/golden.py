"""Golden dataset: a synthetic day at two properties, small enough to compute the expected report by hand."""

from datetime import date, datetime
from decimal import Decimal

from floortally.functions.formulas import TABLE_WIN
from tests.support.tables import DAY, NOON, make_date_fields, session

EVE = date(2018, 12, 31)
NEXT_DAY = date(2021, 6, 19)


def _make_rows(columns: str, *values: tuple, **defaults) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in values]


def _make_readings(site: str, day: date, *values: tuple) -> list[dict]:
    columns = "devid assetnum playcnt coininamt coinoutamt metjp estcashdrop"
    return _make_rows(
        columns,
        *values,
        provider_abbr=site,
        _property_code=site,
        loadtime=NOON,
        **make_date_fields(day),
    )


def _make_shift(site: str, game_id: str | None, **amounts) -> dict:
    zeros = dict.fromkeys(
        (*TABLE_WIN.columns, "posteddrop_other", "posteddrop_other_adj"), 0
    )
    return (
        {"provider_abbr": site, "gameid": game_id, "loadtime": NOON}
        | make_date_fields(DAY)
        | zeros
        | amounts
    )


def make_golden_rows() -> dict[str, list[dict]]:
    sessions = _make_rows(
        "provider_abbr ptnid devid devtypid gameid status timeondevsec cashbuyin totbuyin totwalkwith",
        ("A", 1, 10, 1, None, "CLOSED", 600, 100, 120, 50),
        ("A", 1, 11, 2, None, "CLOSED", 300, 40, 40, None),
        ("A", 3, 10, 1, None, "CLOSED", 100, 10, 10, 0),
        ("A", 0, 10, 1, None, "CLOSED", 50, 5, 5, 0),
        ("A", 2, 10, 1, None, "OPEN", 70, 7, 7, 0),
        ("A", 2, 20, 1, None, "CLOSED", 200, 30, 35, 15),
        ("A", 1, None, 3, "1001", "CLOSED", 900, 200, 250, 100),
        ("A", 0, None, 3, "1001", "CLOSED", 60, 20, 20, 5),
        ("A", 5, None, 3, "5023", "CLOSED", 1200, 80, 80, 90),
        ("A", 4, None, 3, "1001", "CLOSED", 40, 4, 4, 0),
        ("B", 1, 10, 1, None, "CLOSED", 30, 3, 3, 1),
    )
    all_amounts = {
        "posteddrop": 1000,
        "tbl_audit_adj": 10,
        "marker": 200,
        "marker_adj": -20,
    }
    all_amounts |= {
        "closer": 5000,
        "closer_adj": 5,
        "opener": 5400,
        "opener_adj": 4,
        "credit": 300,
        "credit_adj": 3,
    }
    all_amounts |= {"fill": 600, "fill_adj": 2, "tbljp": 70, "tbljp_adj": 1}
    partial_amounts = {"posteddrop": 500, "closer": 1000, "opener": 1100}
    return {
        "zones": _make_rows(
            "zoneid zonename", (1, "MAIN"), (2, "ZONE W"), (3, "WT"), (4, None)
        ),
        "devices": _make_rows(
            "devid zoneid", (10, 1), (11, 1), (20, 2), (21, 3), (40, 4)
        ),
        "patrons": _make_rows(
            "ptnid lastname",
            *enumerate(["House", "Ames", "Bell", "Refused ID", None, "unknown"]),
        ),
        "ratings": [session(ratingid, **row) for ratingid, row in enumerate(sessions)],
        "device_days": [
            *_make_readings(
                "A", DAY, (10, 100, 5, 1000, 700, 50, 400), (11, 101, 0, 0, 0, 0, 0)
            ),
            *_make_readings(
                "A", DAY, (20, 200, 3, 500, 300, 20, 150), (21, 201, 0, 9, 0, 0, 9)
            ),
            *_make_readings(
                "A", DAY, (40, 400, 2, 77, 0, 0, 77), (99, 990, 2, 88, 0, 0, 88)
            ),
            *_make_readings("B", DAY, (10, None, 1, 200, 260, 0, 80)),
            *_make_readings("A", NEXT_DAY, (20, 200, 1, 60, 10, 0, 30)),
            *_make_readings("A", EVE, (10, 100, 1, 30, 10, None, 5)),
        ],
        "table_shifts": [
            _make_shift(
                "A", "1001", **all_amounts, posteddrop_other=25, posteddrop_other_adj=5
            ),
            _make_shift(
                "A",
                "1001",
                **partial_amounts,
                posteddrop_other=40,
                posteddrop_other_adj=None,
            ),
            _make_shift(
                "A", "5023", posteddrop=300, closer=100, opener=100, fill=50, tbljp=10
            ),
            _make_shift(
                "B",
                "1001",
                posteddrop=100,
                closer=50,
                opener=40,
                fill_adj=None,
                posteddrop_other=6,
            ),
            _make_shift("A", None, posteddrop=999),
        ],
        "patron_days": _make_rows(
            "provider_abbr gstid eprused noncashableused",
            ("A", "43", 1600, 10),
            ("A", "43", 800, None),
            ("A", "999", 500, 50),
            ("B", "56", 400, 1),
            ("B", "58", 600, 1),
            ("B", "197", 100, 0),
            loadtime=NOON,
            **make_date_fields(DAY),
        ),
        "signups": _make_rows(
            "ptnid lastname anndate",
            (1, "Ames", datetime(2021, 6, 18, 0, 45)),
            (1, "Ames", datetime(2021, 6, 18, 0, 45)),
            (3, "Refused ID", NOON),
            (6, "Unknown", NOON),
            (None, "Cole", NOON),
            (2, "Bell", datetime(2021, 6, 19, 9)),
            provider_abbr="A",
            loadtime=NOON,
        ),
    }


# One row per measure. Columns: property A on EVE, A and B on DAY, then A and B in the pooled report.
_EXPECTED = """
slotunits              1     2     0         2          0
propslotci             30    1000  200       1000       200
propslotgrosswin       null  250   -60       250        -60
propslotestcashdrop    5     400   80        400        80
cardedslottrips        0     2     1         2          2
cardedslotsec          0     1000  30        1030       1030
cardedslotci           0     150   3         153        153
cardedslotgrosswin     0     120   2         122        122
allfspused             0     12    6.333333  18.333333  18.333333
eprused                0     3     4.333333  7.333333   7.333333
proptabledrop          0     1690  100       1790       1790
proptablegrosswin      0     821   0         931        931
tablempl               0     30    6         36         36
cardedtabletrips       0     2     0         2          2
cardedtablesec         0     960   0         960        960
cardedtabledrop        0     220   0         220        220
cardedtablegrosswin    0     165   0         165        165
hybridunits            0     1     0         1          1
prophybridestcashdrop  0     150   0         150        150
prophybridwin          0     180   0         180        180
cardedhybridtrips      0     1     0         1          1
cardedhybridsec        0     200   0         200        200
cardedhybridcashdrop   0     30    0         30         30
cardedhybridwin        0     20    0         20         20
cardedtotaltrips       0     3     1         3          3
cardedtotalsec         0     3200  30        3230       3230
cardedtotalgrosswin    0     270   2         272        272
proppokerwin           0     240   0         240        240
newsignups             0     2     0         2          2
"""
MEASURE_NAMES, *_COLUMNS = zip(
    *(line.split() for line in _EXPECTED.strip().splitlines()), strict=True
)
_EXPECTED_KEYS = [("A", EVE), ("A", DAY), ("B", DAY), ("A", DAY), ("B", DAY)]
_EXPECTED_ROWS = [
    (*key, *(None if value == "null" else Decimal(value) for value in column))
    for key, column in zip(_EXPECTED_KEYS, _COLUMNS, strict=True)
]
PROPERTY_ROWS = _EXPECTED_ROWS[:3]
POOLED_ROWS = _EXPECTED_ROWS[3:]

"""Small synthetic source tables with dirty but schema-valid data. All names and amounts are fictional.

Values have low cardinality to force duplicate keys and timestamp ties. The data is skewed toward one
card, one machine and one session. Timestamps cluster around midnight, on the time boundaries used
by the jobs, and in the hour skipped by daylight saving time.
"""

from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

from floortally.sources.schemas import AMOUNT, SCHEMAS

DAYS = [
    date(2018, 12, 31),
    date(2019, 1, 1),
    date(2020, 2, 29),
    date(2021, 3, 14),
    date(2021, 4, 30),
]
DAYS += [date(2021, 5, day) for day in (1, 20)] + [
    date(2021, 6, day) for day in (6, 7, 11, 17, 18, 27, 28, 30)
]
DAYS += [date(2021, 7, 1), date(2031, 5, 5), date(1969, 12, 31)]
PROPERTIES = ["A"] * 6 + ["B"] * 3 + ["a", "A ", "", "É"]
NAMES = ["Ames"] * 12 + [
    "Refused ID",
    "Unknown",
    "unknown",
    " Unknown",
    "",
    "NULL",
    'O"Hara, \\jr\n',
    "Żółć",
]
GAMES = ["1001"] * 4 + ["5023"] * 2 + ["1002", "1003", "1004", "5023 ", "50230", ""]
NON_NULL_COLUMNS = {
    "ratings": "ratingid",
    "patrons": "ptnid",
    "devices": "devid",
    "device_moves": "devid movetime",
    "zones": "zoneid",
    "offers": "offerid",
}


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    choice = generator.choice
    zone_names = ["MAIN", "MAIN", "EAST", "ZONE W", "WT", "Zone W", "WT ", None]
    tables = {
        "ratings": [generator.session() for _ in range(2500)],
        "device_days": [generator.reading() for _ in range(700)],
        "table_shifts": [generator.shift() for _ in range(300)],
        "patron_days": [generator.redemption() for _ in range(300)],
        "signups": [generator.signup() for _ in range(150)],
        "patrons": [
            {
                "ptnid": ptnid,
                "lastname": choice(NAMES),
                "mergedto": choice([None, ptnid + 1, generator.randrange(60)]),
            }
            for ptnid in [*range(45), *generator.choices(range(45), k=15)]
        ],
        "devices": [
            {"devid": devid, "zoneid": generator.randrange(9)}
            for devid in [*range(16), 1, 1, 2, 3]
        ],
        "device_moves": [generator.move() for _ in range(120)],
        "zones": [
            {"zoneid": zoneid, "zonename": name}
            for zoneid, name in [*enumerate(zone_names), (1, "WT")]
        ],
    }
    dirty_tables = {
        name: generator.spoiled(name, rows) for name, rows in tables.items()
    }
    return dirty_tables | {
        "offers": generator.spoiled("offers", [generator.offer() for _ in range(300)])
    }


class _RowGenerator(Random):
    def card(self) -> int:
        return self.choice([7, 7, 7, 0, *self.choices(range(50), k=5)])

    def machine(self) -> int:
        return self.choice([1, self.randrange(18), self.randrange(18)])

    def amount(self) -> Decimal:
        if self.random() < 0.002:
            return Decimal(self.choice(["9999999999999999.99", "-9999999999999999.99"]))
        return Decimal(
            self.choice([0, 100, -250, 500_000, *self.choices(range(30_000), k=6)])
        ).scaleb(-2)

    def moment(self, day: date) -> datetime:
        offset = self.choice(
            [0, 0, 1, 299, 300, 301, 600, 1800, 3300, 3599, self.randrange(3600)]
        )
        base_time = time(
            self.choice([0, 2, 4, 6, 23, 23]),
            microsecond=self.choice([0, 0, 0, 1, 999_999]),
        )
        return datetime.combine(day, base_time) + timedelta(seconds=offset)

    def arrival(self, event_time: datetime) -> datetime:
        return event_time + timedelta(
            hours=self.choice([-30, 0, 1, 1, 12, 24, 72, 73, 96, 400])
        )

    def fact(
        self,
        table_name: str,
        date_columns: str = "year month day",
        event_time: datetime | None = None,
    ) -> dict:
        event_time = event_time or self.moment(self.choice(DAYS))
        bad_dates = [
            (2021, 6, 31),
            (2021, 13, 1),
            (2021, 2, 29),
            (2021, 6, 0),
            (2021, 0, 5),
            (21, 6, 5),
            (9021, 6, 5),
        ]
        parts = (
            self.choice(bad_dates)
            if self.random() < 0.04
            else (event_time.year, event_time.month, event_time.day)
        )
        amounts = {
            field.name: self.amount()
            for field in SCHEMAS[table_name]
            if field.dataType == AMOUNT
        }
        common_fields = {
            "provider_abbr": self.choice(PROPERTIES),
            "loadtime": self.arrival(event_time),
        }
        return (
            common_fields
            | dict(zip(date_columns.split(), parts, strict=True))
            | amounts
        )

    def session(self) -> dict:
        start_time = self.moment(self.choice(DAYS))
        device_type = self.choice([1, 1, 2, 3, 3, 3, 3, 9])
        return self.fact(
            "ratings", "yyyyinserted mminserted ddinserted", start_time
        ) | {
            "ratingid": self.choice([5, -(2**62), *self.choices(range(1500), k=10)]),
            "ptnid": self.card(),
            "devid": self.choice([50, 50, 51]) if device_type == 3 else self.machine(),
            "devtypid": device_type,
            "gameid": self.choice(GAMES),
            "status": self.choice(
                ["CLOSED"] * 14 + ["OPEN", "OPEN", "VOID", "Closed", "CLOSED "]
            ),
            "timeondevsec": self.choice(
                [-5, 0, 1, 300, 300, 600, 3600, 7200, 86_400, 86_401, 2**32]
            ),
            "starttime": start_time,
        }

    def reading(self) -> dict:
        return self.fact("device_days") | {
            "_property_code": self.choice(["P1", "P1", "P2"]),
            "devid": self.machine(),
            "assetnum": self.randrange(5),
            "playcnt": self.choice([-1, 0, 1, 40, 40, 40]),
        }

    def shift(self) -> dict:
        fields = {
            "gameid": self.choice(GAMES),
            "devid": self.choice([50, 51, 52]),
            "shiftnum": self.choice([1, 2, 3]),
        }
        return self.fact("table_shifts") | fields

    def redemption(self) -> dict:
        site_id = self.choice(["43", "56", "58", "197", "043", "43 ", ""])
        return self.fact("patron_days") | {"gstid": site_id, "ptnid": self.card()}

    def signup(self) -> dict:
        signup_time = self.moment(self.choice(DAYS))
        patron = {
            "provider_abbr": self.choice(PROPERTIES),
            "ptnid": self.card(),
            "lastname": self.choice(NAMES),
        }
        return patron | {"anndate": signup_time, "loadtime": self.arrival(signup_time)}

    def offer(self) -> dict:
        arm = self.choice(["OFFERED", "HELD_OUT"] * 4 + ["Offered", "HELD_OUT "])
        row = self.fact("offers") | {
            "offerid": self.randrange(250),
            "ptnid": self.card(),
            "arm": arm,
        }
        return {column: row[column] for column in SCHEMAS["offers"].names}

    def move(self) -> dict:
        move_time = datetime.combine(self.choice(DAYS), time(self.choice([0, 23])))
        load_time = self.moment(self.choice(DAYS))
        return {
            "devid": self.machine(),
            "zoneid": self.randrange(9),
            "movetime": move_time,
            "loadtime": load_time,
        }

    def spoiled(self, table_name: str, rows: list[dict]) -> list[dict]:
        """Inject random nulls and duplicate rows, some with a later load time."""
        non_null = {"loadtime", *NON_NULL_COLUMNS.get(table_name, "").split()}
        rows = [
            {
                k: None if k not in non_null and self.random() < 0.03 else v
                for k, v in row.items()
            }
            for row in rows
        ]
        for row in self.sample(rows, len(rows) // 8):
            delay = timedelta(days=self.choice([0, 9]))
            rows.append(
                row | {"loadtime": row["loadtime"] + delay}
                if "loadtime" in row
                else row
            )
        self.shuffle(rows)
        return rows

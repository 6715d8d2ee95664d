"""SQL fragments shared by the ``sql`` modules, which provide a DuckDB reference implementation of each query.

The reference queries assume the default house rules and are written for clarity rather than for scale.
The tests validate the Spark jobs against them.
"""


def valid_date(year: str, month: str, day: str) -> str:
    """Return SQL that builds a date from its parts, yielding null if they are invalid."""
    return f"CASE WHEN {year} BETWEEN 1 AND 9999 THEN try(make_date({year}, {month}, {day})) END"


def cast_money(amount: str) -> str:
    """Return SQL that casts an amount to the standard output money type."""
    return f"CAST({amount} AS DECIMAL(38, 2))"


def safe_divide(dividend: str, divisor: str) -> str:
    """Return SQL for a division that yields null when the divisor is zero."""
    return f"(({dividend})::DOUBLE / nullif(({divisor})::DOUBLE, 0))"


def adjusted_sum(column: str) -> str:
    """Return SQL for the sum of a gaming table amount plus the sum of its adjustments."""
    return f"(sum({column}) + sum({column}_adj))"


def divide_by_2400(amount: str) -> str:
    """Return SQL that divides by 2400 exactly to six places, avoiding DuckDB's floating-point decimal division."""
    millionths = (
        f"sign({amount}) * (((abs({amount}) * 100)::HUGEINT * 10000 + 1200) // 2400)"
    )
    return f"CAST(({millionths})::DECIMAL(30, 0) * 0.000001 AS DECIMAL(38, 6))"


SESSION_DAY = valid_date("yyyyinserted", "mminserted", "ddinserted")
FEED_DAY = valid_date('"year"', '"month"', '"day"')
GAMING_DAY_BY_FEED = {
    "ratings": SESSION_DAY,
    "device_days": FEED_DAY,
    "table_shifts": FEED_DAY,
    "patron_days": FEED_DAY,
    "signups": "anndate::DATE",
}
FEEDS_WITH_GAMING_DAY = {
    feed: f"(SELECT *, {day_sql} AS gamingday FROM {feed})"
    for feed, day_sql in GAMING_DAY_BY_FEED.items()
}
SESSIONS, METERS, SHIFTS, REDEMPTIONS, SIGNUPS = FEEDS_WITH_GAMING_DAY.values()
MONTH = "date_trunc('month', gamingday)::DATE"

IS_HYBRID_ZONE = "zonename IN ('ZONE W', 'WT')"
IS_IDENTIFIED = (
    "NOT (starts_with(lastname, 'Refused') OR starts_with(lastname, 'Unknown'))"
)
IS_PLAY = "status = 'CLOSED' AND devtypid BETWEEN 1 AND 3"
IS_CARDED_PLAY = f"{IS_PLAY} AND ptnid <> 0"
IS_IDENTIFIED_PLAY = (
    f"{IS_CARDED_PLAY} AND ptnid IN (SELECT ptnid FROM patrons WHERE {IS_IDENTIFIED})"
)
IS_TIMED = "starttime IS NOT NULL AND timeondevsec BETWEEN 1 AND 86400"
END_TIME = "starttime + to_seconds(timeondevsec)"
ZONE_JOINS = "JOIN devices USING (devid) JOIN zones USING (zoneid)"

SESSION_WIN = cast_money("sum(totbuyin) - sum(totwalkwith)")
MACHINE_WIN = cast_money("sum(coininamt) - sum(coinoutamt) - sum(metjp)")
TABLE_DROP = cast_money(
    f"sum(posteddrop) + sum(tbl_audit_adj) + {adjusted_sum('marker')}"
)
TABLE_WIN = cast_money(
    f"{TABLE_DROP} + {adjusted_sum('closer')} + {adjusted_sum('credit')}"
    f" - {adjusted_sum('opener')} - {adjusted_sum('fill')} - {adjusted_sum('tbljp')}"
)

POINT_RATE = "CASE gstid WHEN '43' THEN 800 WHEN '56' THEN 400 WHEN '58' THEN 200 WHEN '197' THEN 300 END"
POINTS_VALUE = divide_by_2400(f"sum(eprused::DECIMAL(28, 2) * (2400 // {POINT_RATE}))")
FREE_PLAY_VALUE = divide_by_2400(
    f"sum(eprused::DECIMAL(28, 2) * (2400 // {POINT_RATE}) + noncashableused::DECIMAL(28, 2) * 2400)"
)

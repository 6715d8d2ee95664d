"""DuckDB SQL equivalents of the drill-down queries."""

from floortally.functions.sql import (
    IS_HYBRID_ZONE,
    ZONE_JOINS,
    METERS,
    IS_IDENTIFIED,
    POINT_RATE,
    POINTS_VALUE,
    REDEMPTIONS,
    SESSION_WIN,
    SESSIONS,
    SHIFTS,
    SIGNUPS,
    safe_divide,
    divide_by_2400,
    cast_money,
)
from floortally.metrics.sql import (
    CARDED_SLOTS,
    HYBRID_MACHINES,
    SLOT_MACHINES,
    TABLE_GAMES,
    block,
)
from floortally.sources.schemas import DIMENSIONS, FACTS, report_schema

_KEYS = "provider_abbr, gamingday"
_SESSION = f"SELECT ratingid, {_KEYS}, ptnid, devid, devtypid, gameid, status"
_METER = f"SELECT {_KEYS}, devid, playcnt, coininamt"

SOURCE_ROW_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS source, count(*) AS row_count,
          count(*) FILTER ({" AND ".join(f"t.{column} IS NOT NULL" for column in report_schema(name).names)})
            AS complete
        FROM {name} t""" for name in FACTS + DIMENSIONS
)
CARDED_SHARE_FROM_VIEWS = f"""
SELECT {_KEYS}, propslotgrosswin, cardedslotgrosswin,
       {safe_divide("cardedslotgrosswin", "propslotgrosswin")} AS carded_share
FROM ({SLOT_MACHINES}) LEFT JOIN ({CARDED_SLOTS}) USING ({_KEYS})
"""

FINISHED_SESSIONS = f"{_SESSION} FROM {SESSIONS} WHERE status = 'CLOSED'"
CARDED_SESSIONS = f"{_SESSION} FROM {SESSIONS} WHERE ptnid <> 0"
MACHINE_SESSIONS = f"{_SESSION} FROM {SESSIONS} WHERE devtypid IN (1, 2)"
SESSIONS_OUTSIDE_POKER = f"{_SESSION} FROM {SESSIONS} WHERE gameid <> '5023'"
IDENTIFIED_PATRONS = f"SELECT ptnid, lastname FROM patrons WHERE {IS_IDENTIFIED}"
METERS_IN_SERVICE = f"{_METER}, playcnt > 0 AS played FROM {METERS} WHERE playcnt >= 0"
METERS_SINCE_YEAR = f'{_METER} FROM {METERS} WHERE "year" >= 2019'
METERS_OF_RECENT_DAYS = f"{_METER} FROM {METERS} WHERE gamingday >= DATE '2021-06-30'"
METERS_OF_DAY = f"{_METER} FROM {METERS} WHERE gamingday = DATE '2021-06-18'"
METERS_OF_MONTH = f'{_METER} FROM {METERS} WHERE "year" = 2021 AND "month" = 6'

METERS_WITH_ZONE = f"""
{_METER}, zoneid, zonename, count(*) AS listings
FROM (SELECT *, row_number() OVER () AS reading FROM {METERS}) {ZONE_JOINS} GROUP BY reading, 1, 2, 3, 4, 5, 6, 7
"""
METERS_OUTSIDE_HYBRID_ZONES = (
    f"SELECT * FROM ({METERS_WITH_ZONE}) WHERE NOT {IS_HYBRID_ZONE}"
)
SESSIONS_WITH_PATRON = f"""
{_SESSION}, lastname, listings, name_matches
FROM {SESSIONS} JOIN (
  SELECT ptnid, min(p.lastname) AS lastname, count(*) AS listings, count(*) FILTER ({IS_IDENTIFIED}) AS name_matches
  FROM patrons p GROUP BY ptnid
) USING (ptnid)
"""
SLOTS_WITH_TABLE_GAMES = (
    f"SELECT * FROM ({SLOT_MACHINES}) LEFT JOIN ({TABLE_GAMES}) USING ({_KEYS})"
)
SLOTS_WITH_POOLED_POKER = f"""
SELECT gamingday, * EXCLUDE (gamingday)
FROM ({SLOT_MACHINES}) LEFT JOIN ({block("poker", "gamingday")}) USING (gamingday)
"""
SIGNUPS_BY_DATE_LABEL = f"""
SELECT provider_abbr, strftime(anndate, '%Y') AS year_label, strftime(anndate, '%m') AS month_label,
       strftime(anndate, '%d') AS day_label, count(ptnid) AS newsignups
FROM signups WHERE {IS_IDENTIFIED} GROUP BY ALL
"""
SLOTS_WITH_SIGNUPS_BY_LABEL = f"""
SELECT s.provider_abbr, gamingday, slotunits, year_label, month_label, day_label, newsignups
FROM ({SLOT_MACHINES}) s LEFT JOIN ({SIGNUPS_BY_DATE_LABEL}) l
  ON s.provider_abbr = l.provider_abbr AND strftime(gamingday, '%Y%m%d') = year_label || month_label || day_label
"""
SLOTS_WITH_HYBRIDS = f"""
SELECT s.*, coalesce(hybridunits, 0) AS hybridunits, coalesce(prophybridwin, 0) AS prophybridwin,
       coalesce(prophybridestcashdrop, 0) AS prophybridestcashdrop, coalesce(hybridestdrop, 0) AS hybridestdrop
FROM ({SLOT_MACHINES}) s LEFT JOIN ({HYBRID_MACHINES}) USING ({_KEYS})
"""
SLOTS_IN_DAY_ORDER = (
    f"{SLOT_MACHINES} ORDER BY gamingday NULLS LAST, provider_abbr NULLS LAST"
)
TABLE_GAMES_AS_SHOWN = f"""
SELECT {_KEYS}, coalesce(t.proptabledrop, 0) AS proptabledrop,
       coalesce(t.proptablegrosswin, 0) AS proptablegrosswin, coalesce(t.tablempl, 0) AS tablempl
FROM ({TABLE_GAMES}) LEFT JOIN ({TABLE_GAMES}) t USING ({_KEYS})
"""

METERED_COIN_IN = f"SELECT {_KEYS}, {cast_money('sum(coininamt)')} AS coin_in FROM {METERS} GROUP BY ALL"
TAGGED_READINGS = f"SELECT {_KEYS}, count(*) AS readings, count(assetnum) AS units FROM {METERS} GROUP BY ALL"
DISTINCT_CARDS = f"""
SELECT {_KEYS}, count(*) AS messages, count(DISTINCT ptnid) AS cards FROM {SESSIONS} GROUP BY ALL
"""
SESSION_WIN_BY_METHOD = f"""
SELECT {_KEYS}, {SESSION_WIN} AS win,
       {cast_money("sum(totbuyin::DECIMAL(28, 2) - totwalkwith)")} AS complete_rows_win
FROM {SESSIONS} GROUP BY ALL
"""
OTHER_TABLE_DROP = f"""
SELECT {_KEYS}, {cast_money("sum(posteddrop_other::DECIMAL(28, 2) + posteddrop_other_adj)")} AS other_drop
FROM {SHIFTS} GROUP BY ALL
"""
POINT_VALUE_BY_SITE = f"""
SELECT provider_abbr, gstid, {cast_money("sum(eprused)")} AS points, {POINTS_VALUE} AS value
FROM patron_days GROUP BY ALL
"""
ENROLMENTS_PER_DAY = (
    f"SELECT gamingday, count(ptnid) AS enrolments FROM {SIGNUPS} GROUP BY ALL"
)
METER_FRESHNESS = f"""
SELECT provider_abbr, max(gamingday) FILTER (gamingday <= current_date) AS latest_day,
       count(*) FILTER (gamingday > current_date) AS future_readings
FROM {METERS} GROUP BY ALL
"""

MACHINE_DAY_RESULTS = f"""
SELECT {_KEYS}, devid AS machine, playcnt AS games, coininamt AS coin_in,
       {cast_money("coininamt")} - coinoutamt - metjp AS win
FROM {METERS}
"""
SHIFT_RESULTS = f"""
SELECT {_KEYS}, devid, shiftnum, gameid,
       {cast_money("posteddrop")} + tbl_audit_adj + marker + marker_adj AS total_drop,
       total_drop + closer + closer_adj + credit + credit_adj
         - opener - opener_adj - fill - fill_adj - tbljp - tbljp_adj AS win
FROM {SHIFTS}
"""
REDEMPTION_RATES = (
    f"SELECT {_KEYS}, ptnid, gstid, ({POINT_RATE})::BIGINT AS rate FROM {REDEMPTIONS}"
)
REDEMPTION_VALUES = f"""
SELECT {_KEYS}, ptnid, gstid, eprused AS points, {divide_by_2400("shares")} AS value
FROM (SELECT *, eprused::DECIMAL(28, 2) * (2400 // {POINT_RATE}) AS shares FROM {REDEMPTIONS})
"""
SESSION_DATE_FIELDS = f"""
SELECT yyyyinserted, mminserted, ddinserted, gamingday, count(*) AS messages FROM {SESSIONS} GROUP BY ALL
"""
METER_DEADLINES = f"""
SELECT {_KEYS}, devid, gamingday + 3 AS last_run_date, loadtime::DATE <= gamingday + 3 AS in_time FROM {METERS}
"""

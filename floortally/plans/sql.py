"""DuckDB SQL equivalents of the reports."""

from floortally.functions.sql import FEEDS_WITH_GAMING_DAY, MONTH, IS_IDENTIFIED
from floortally.ingest.sql import RATINGS_CURRENT_UPSERT
from floortally.metrics.sql import ATTACHED_BLOCK_NAMES, block
from floortally.plans.reports import MEASURES, SLOT_MEASURES


def report(
    period_filter: str,
    slots_by: str = "provider_abbr",
    matched_on: str = "provider_abbr, gamingday",
) -> str:
    """Build the report SQL by left-joining every other block to the slot rows matching ``period_filter``."""
    measures = ", ".join(
        name if name in SLOT_MEASURES else f"coalesce({name}, 0) AS {name}"
        for name in MEASURES
    )
    joins = " ".join(
        f"LEFT JOIN ({block(name, matched_on)}) USING ({matched_on})"
        for name in ATTACHED_BLOCK_NAMES
    )
    slots_sql = block("slot_machines", f"{slots_by}, gamingday", period_filter)
    return f"SELECT {slots_by}, gamingday, {measures} FROM ({slots_sql}) {joins}"


def _as_of_noon_sql(run_date: str, query: str) -> str:
    """Rewrite the query to read only fact rows loaded before noon on ``run_date``."""
    for feed in FEEDS_WITH_GAMING_DAY.values():
        query = query.replace(
            feed, f"(FROM {feed} WHERE loadtime < TIMESTAMP '{run_date} 12:00:00')"
        )
    return query


def _report_run_sql(run_date: str, period_filter: str) -> str:
    return f"SELECT *, DATE '{run_date}' AS run_date FROM ({_as_of_noon_sql(run_date, report(period_filter))})"


def _unpivot_measures_sql(query: str) -> str:
    values = ", ".join(f"{name}::DECIMAL(38, 6)" for name in MEASURES)
    return f"""SELECT provider_abbr, gamingday, unnest({list(MEASURES)}) AS measure, unnest([{values}]) AS value
               FROM ({query})"""


PROPERTY_DAILY_REPORT = report("gamingday >= DATE '2021-07-03' - 3")
POOLED_DAILY_REPORT = report(
    '"year" >= 2019', slots_by="_property_code", matched_on="gamingday"
)
SINGLE_DAY_REPORT = report("gamingday = DATE '2021-06-18'")
MONTH_REPORT = report('"year" = 2021 AND "month" = 6')
FULL_REPORT_TABLE = report("gamingday IS NOT NULL")
REPORT_TABLE_REPLACE = report("gamingday >= DATE '2021-06-21' - 3")
REPORT_BACKFILL_RESUME = f"SELECT *, {MONTH} AS report_month FROM ({FULL_REPORT_TABLE})"

DEDUPLICATED_DAILY_REPORT = f"""
WITH ratings AS ({RATINGS_CURRENT_UPSERT}),
  device_days AS (SELECT DISTINCT * EXCLUDE (loadtime) FROM device_days),
  table_shifts AS (SELECT DISTINCT * EXCLUDE (loadtime) FROM table_shifts),
  patron_days AS (SELECT DISTINCT * EXCLUDE (loadtime) FROM patron_days),
  signups AS (SELECT DISTINCT * EXCLUDE (loadtime) FROM signups),
  devices AS (SELECT DISTINCT * FROM devices),
  zones AS (SELECT DISTINCT * FROM zones),
  patrons AS (SELECT DISTINCT ON (ptnid) * FROM patrons WHERE {IS_IDENTIFIED})
{FULL_REPORT_TABLE}
"""

REPORT_HISTORY_UPSERT = f"""
SELECT * FROM (
  {_report_run_sql("2021-06-28", "gamingday IS NOT NULL")}
  UNION ALL {_report_run_sql("2021-06-30", "gamingday >= DATE '2021-06-30' - 3")}
  UNION ALL {_report_run_sql("2021-07-02", "gamingday >= DATE '2021-07-02' - 3")}
)
QUALIFY run_date = max(run_date) OVER (PARTITION BY provider_abbr, gamingday)
"""

_PUBLISHED_DAYS = report("gamingday < DATE '2021-06-28'")

REPORT_LATE_RESTATEMENT = f"""
SELECT n.provider_abbr, n.gamingday, n.measure, o.value AS old_value, n.value AS new_value,
       o.measure IS NULL AS is_new_row
FROM ({_unpivot_measures_sql(_PUBLISHED_DAYS)}) n
LEFT JOIN ({_unpivot_measures_sql(_as_of_noon_sql("2021-06-28", _PUBLISHED_DAYS))}) o
  ON n.provider_abbr IS NOT DISTINCT FROM o.provider_abbr AND n.gamingday = o.gamingday AND n.measure = o.measure
WHERE o.value IS DISTINCT FROM n.value
"""

LOAD_THEN_REPORT = f"FROM ({PROPERTY_DAILY_REPORT}) WHERE provider_abbr IS NOT NULL"

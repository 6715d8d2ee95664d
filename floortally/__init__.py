"""Daily operating reports and floor analytics for a casino group, as Spark jobs."""

from floortally.metrics.totals import metric_block
from floortally.plans import periods
from floortally.plans.reports import pooled_report, property_report
from floortally.rules import HouseRules
from floortally.session import build_session
from floortally.sources.loading import load_report_tables, load_table, load_tables

__all__ = [
    "HouseRules",
    "build_session",
    "load_report_tables",
    "load_table",
    "load_tables",
    "metric_block",
    "periods",
    "pooled_report",
    "property_report",
]

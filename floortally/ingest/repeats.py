"""Deduplication of the source tables."""

from pyspark.sql import functions as F

from floortally.functions.predicates import is_named
from floortally.ingest.sessions import latest_messages
from floortally.rules import DEFAULT_RULES, HouseRules
from floortally.sources.loading import Tables
from floortally.sources.schemas import record_columns


def deduplicate_tables(tables: Tables, rules: HouseRules = DEFAULT_RULES) -> Tables:
    """Deduplicate the report's eight tables, keeping the latest message per session and one row per identified patron.

    Conflicting records, such as a machine listed in two zones, are not duplicates and are kept.
    """
    deduplicated = {
        name: df.select(*record_columns(name)).distinct() for name, df in tables.items()
    }
    deduplicated["ratings"] = latest_messages(tables["ratings"], rules)
    identified_patrons = tables["patrons"].filter(is_named(rules))
    deduplicated["patrons"] = identified_patrons.groupBy("ptnid").agg(
        F.min("lastname").alias("lastname")
    )
    return deduplicated

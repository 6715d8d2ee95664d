"""Spark sessions configured to exercise the code paths used for large datasets."""

from pyspark.sql import SparkSession


def create_shuffle_session(spark: SparkSession) -> SparkSession:
    """Create a session that disables broadcast joins and partition coalescing, so even tiny inputs are shuffled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.floortally.broadcastRows", "-1")
    return session

"""Read and write CSV extracts that preserve arbitrary text and full timestamp precision.

The format is UTF-8 with a header and ``\\n`` between records. Values are quoted where needed, and quotes
are escaped by doubling. Nulls are written as empty fields and empty strings as ``""`` to distinguish them.
"""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField, StructType

CSV_FORMAT = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


@dataclass(frozen=True)
class IngestResult:
    """The stored output of an ingest: records that match the schema, and the raw text of malformed records."""

    accepted: DataFrame
    quarantined: DataFrame


def write_extract(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV extract files to a new folder."""
    df.write.options(**CSV_FORMAT, timestampNTZFormat=TIME_FORMAT).csv(path)


def ingest_extract(
    spark: SparkSession,
    extract_path: str,
    schema: StructType,
    output_path: str,
    records_sent: int | None = None,
) -> IngestResult:
    """Parse an extract once and write it to a new folder, partitioned into ``outcome=accepted`` and ``quarantined``.

    The job fails if a header does not match the schema, or if the stored record count differs from
    the sender's ``records_sent``. Values may contain line breaks, so each file is read by a single task,
    and large extracts should be split into many files.
    """
    parsed_df = (
        spark.read.schema(
            StructType([*schema.fields, StructField("raw_record", StringType())])
        )
        .options(
            **CSV_FORMAT,
            multiLine="true",
            enforceSchema="false",
            columnNameOfCorruptRecord="raw_record",
        )
        # Spark reads any value equal to this sentinel as null, so it must never occur in an extract.
        .option("nullValue", uuid4().hex)
        .csv(extract_path)
        .withColumn(
            "outcome", expr("IF(raw_record IS NULL, 'accepted', 'quarantined')")
        )
    )
    parsed_df.write.partitionBy("outcome").parquet(output_path)
    stored_df = spark.read.schema(parsed_df.schema).parquet(output_path)
    if (
        records_sent is not None
        and (records_stored := stored_df.count()) != records_sent
    ):
        raise ValueError(
            f"{extract_path}: {records_sent} records were sent, but {records_stored} were read"
        )
    return IngestResult(
        accepted=stored_df.filter("outcome = 'accepted'").select(*schema.names),
        quarantined=stored_df.filter("outcome = 'quarantined'").select("raw_record"),
    )

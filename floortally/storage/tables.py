"""Result tables stored as plain partitioned Parquet, with partition-level updates."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from floortally.operators.joins import join_null_safe
from floortally.storage.files import Folder, OwnFolder
from floortally.storage.workspace import materialize

_READY = "ready"
_APPLIED = "applied"
_EMPTIED = "emptied-"
# Adaptive query execution coalesces these write tasks for small partitions and splits them for large ones.
_WRITERS_PER_PARTITION = 8
_SMALL_FILE_BYTES = 4 << 20

# The latest snapshot this process wrote for each table, keyed by (folder, database, table name).
_owned_folders: dict[tuple[str, str, str], OwnFolder] = {}


def replace_table(
    df: DataFrame, name: str, folder: str | None = None, file_format: str = "parquet"
) -> DataFrame:
    """Create or overwrite a catalog table and return its new contents.

    The data is materialized before the table is modified, so a failed job leaves the old contents intact.
    The table is managed unless ``folder`` is given, in which case each snapshot is written to a new
    subdirectory and the table location is swapped in one step. The previous snapshot is deleted if this
    process wrote it.
    """
    spark = df.sparkSession
    if folder is None:
        materialize(df).write.format(file_format).mode("overwrite").saveAsTable(name)
    else:
        snapshot_dir = Folder(spark, folder).new_child()
        df.write.format(file_format).save(snapshot_dir.path)
        if _can_repoint_table(df, name, file_format):
            escaped_uri = snapshot_dir.uri().replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) SET LOCATION '{escaped_uri}'",
                {"name": name},
            )
        else:
            spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})
            spark.catalog.createTable(name, snapshot_dir.path, file_format, df.schema)
        table_key = folder, spark.catalog.currentDatabase(), name
        if table_key in _owned_folders:
            _owned_folders[table_key].remove()
        _owned_folders[table_key] = snapshot_dir
    return spark.table(name)


def _can_repoint_table(df: DataFrame, name: str, file_format: str) -> bool:
    """Return whether an external table with this name exists with the same schema and file format."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(name) or spark.table(name).dtypes != df.dtypes:
        return False
    metadata = {
        row[:2]
        for row in spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": name}
        ).collect()
    }
    return {("Type", "EXTERNAL"), ("Provider", file_format)} <= metadata


@dataclass(frozen=True)
class PartitionSpec:
    """A partition column, the SQL expression for its non-null integer value, and the sort column within files.

    Partition values are enumerated on the driver, so their cardinality must not grow with the row count.
    """

    column: str
    formula: str
    sorted_by: str


def by_year(day: str) -> PartitionSpec:
    """Partition by the calendar year of a date or timestamp column. Nulls go to partition 0."""
    return PartitionSpec("yyyy", f"coalesce(year({day}), 0)", day)


def by_month(day: str) -> PartitionSpec:
    """Partition by the calendar month of a date or timestamp column. Nulls go to partition 0."""
    return PartitionSpec(
        "yyyymm", f"coalesce(year({day}) * 100 + month({day}), 0)", day
    )


def by_day(day: str) -> PartitionSpec:
    """Partition by the calendar day of a date or timestamp column. Nulls go to partition 0."""
    return PartitionSpec(
        "yyyymmdd",
        f"coalesce(year({day}) * 10000 + month({day}) * 100 + day({day}), 0)",
        day,
    )


def partition_by_id_range(
    column: str, ids_per_range: int, partitions: int
) -> PartitionSpec:
    """Assign ID ranges round-robin to a fixed number of partitions, so IDs issued together are co-located."""
    return PartitionSpec(
        "id_range",
        f"CAST(pmod({column} DIV {ids_per_range}, {partitions}) AS int)",
        column,
    )


class StoredTable:
    """A single-writer partitioned Parquet table that any Parquet reader can open.

    Spark does not overwrite partitions atomically, and a merged partition holds the only copy of
    its existing rows. New data is therefore staged in a write-ahead journal, which ``recover``
    replays to complete an interrupted update.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partitioning: PartitionSpec,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partitioning = partitioning
        self._folder = Folder(spark, path)
        self._journals = self._folder.child("_journal")

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Return an empty DataFrame if nothing has been written."""
        partition_names = self._stored_names(partitions)
        if not partition_names:
            return self._no_rows()
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self._folder.path}/{name}" for name in partition_names)
        )

    def partitions(self) -> list[int]:
        """Return the values of the existing partitions."""
        return [int(name.partition("=")[2]) for name in self._stored_names(None)]

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values of the rows in ``df``."""
        return [
            value
            for (value,) in df.selectExpr(self.partitioning.formula)
            .distinct()
            .collect()
        ]

    def append(self, df: DataFrame) -> None:
        """Append rows. Not idempotent: repeating a call writes duplicates."""
        self.recover()
        self._writer(self._balanced(df)).mode("append").parquet(self._folder.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``. Unrelated files in the table directory are preserved."""
        self.recover()
        self._write_over(self._stored_names(None), df)

    def upsert(
        self, changes_df: DataFrame, keys: Sequence[str], keep: str = "true"
    ) -> None:
        """Idempotently update or insert rows by key, using null-safe equality.

        A change that does not satisfy the SQL predicate ``keep`` is treated as a delete. Each change must
        map to the partition of the row it replaces, which always holds when partitioning on a key column.
        """
        changes_df = materialize(changes_df)
        upserts_df = changes_df.filter(keep).selectExpr(*self.schema.names)
        self.rewrite(
            self.partitions_of(changes_df),
            lambda existing_df: join_null_safe(
                existing_df, changes_df.select(*keys), keys, "left_anti"
            ).unionByName(upserts_df),
        )

    def rewrite(
        self, partitions: Sequence[int], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the given partitions with ``transform(df)``. Its output must stay within those partitions."""
        self.recover()
        if partitions:
            self._write_over(
                self._stored_names(partitions), transform(self.read(partitions))
            )

    def compact(
        self, small_files_tolerated: int = 4 * _WRITERS_PER_PARTITION
    ) -> list[int]:
        """Compact partitions where appends have left too many small files, and return their values."""

        def count_small_files(partition: int) -> int:
            sizes = self._folder.child(
                f"{self.partitioning.column}={partition}"
            ).sizes()
            return sum(size < _SMALL_FILE_BYTES for size in sizes)

        fragmented = [
            partition
            for partition in self.partitions()
            if count_small_files(partition) > small_files_tolerated
        ]
        self.rewrite(fragmented, lambda df: df)
        return fragmented

    def recover(self) -> None:
        """Replay the journal of any interrupted update. Writers call this before reading the table."""
        for name in self._journals.names():
            journal = self._journals.child(name)
            markers = journal.names()
            if _READY in markers and _APPLIED not in markers:
                self._apply(journal)

    def _write_over(self, partition_names: Sequence[str], df: DataFrame) -> None:
        if not partition_names:
            self._overwrite_partitions(self._balanced(df))
            return
        with self._journals.scratch_child() as journal:
            data_dir = journal.child("rows")
            self._writer(self._balanced(df)).parquet(data_dir.path)
            for name in set(partition_names) - data_dir.names():
                journal.touch(_EMPTIED + name)
            journal.touch(_READY)
            self._apply(journal)

    def _apply(self, journal: Folder) -> None:
        self._overwrite_partitions(
            self.spark.read.schema(self.schema).parquet(f"{journal.path}/rows")
        )
        for marker in journal.names():
            if marker.startswith(_EMPTIED):
                partition_path = f"{self._folder.path}/{marker.removeprefix(_EMPTIED)}"
                self._no_rows().write.mode("overwrite").parquet(partition_path)
        journal.touch(_APPLIED)

    def _overwrite_partitions(self, df: DataFrame) -> None:
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self._folder.path)

    def _labelled(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table schema and add the partition column."""
        cast_exprs = [
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        ]
        return df.selectExpr(
            *cast_exprs, f"{self.partitioning.formula} AS {self.partitioning.column}"
        )

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Salt and rebalance so that small partitions produce few files and large ones span many tasks."""
        salted_df = self._labelled(df).selectExpr(
            "*", f"pmod(hash(*), {_WRITERS_PER_PARTITION}) AS _writer"
        )
        return salted_df.hint("rebalance", self.partitioning.column, "_writer")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_column = self.partitioning.column
        sort_expr = expr(self.partitioning.sorted_by)
        return (
            self._labelled(df)
            .sortWithinPartitions(partition_column, sort_expr)
            .write.partitionBy(partition_column)
        )

    def _stored_names(self, partitions: Iterable[int] | None) -> list[str]:
        prefix = f"{self.partitioning.column}="
        names = {name for name in self._folder.names() if "=" in name}
        if not all(name.startswith(prefix) for name in names):
            raise ValueError(
                f"{self._folder.path} holds a table that is not partitioned by {self.partitioning.column}"
            )
        return sorted(
            names
            if partitions is None
            else names & {f"{prefix}{value}" for value in partitions}
        )

    def _no_rows(self) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        ]
        # The optimizer eliminates joins against an always-false filter, but not against an empty range.
        return self.spark.range(1).selectExpr(*null_exprs).filter("false")

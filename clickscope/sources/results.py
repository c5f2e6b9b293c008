"""Task-tagged result tables in a folder, and the JDBC connectors.

Each result table is a Parquet folder partitioned by its tag column
(``task_id`` for task results, ``date`` for daily ad statistics). Writing a
tag replaces exactly that partition with Spark's static-partition
``INSERT OVERWRITE``, so a rerun leaves the same table as one run and other
tags are untouched, even when the new result has no rows.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _sql_literal(value) -> str:
    if isinstance(value, (int,)) and not isinstance(value, bool):
        return str(int(value))
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


# Partitions that a task writes side by side. Beyond them it sorts its remaining rows by partition.
OPEN_PARTITIONS = 64


@contextmanager
def _side_by_side(spark: SparkSession) -> Iterator[None]:
    """Writes within leave out the sort by partition, which holds all rows of a task in memory."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, OPEN_PARTITIONS)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


_TURNS: dict[str, threading.RLock] = {}


class ResultStore:
    """A folder of partitioned result tables.

    Threads may share it: writes to one table, and looks at its files, take
    turns, because Spark keeps the unfinished files of all writes to a table
    in one folder and removes it after each.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tag = hashlib.sha1(self.root.encode()).hexdigest()[:10]
        self._registered: set[str] = set()

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _turn(self, table: str) -> threading.RLock:
        return _TURNS.setdefault(self.path(table), threading.RLock())

    def _catalog_name(self, table: str) -> str:
        return f"clickscope_{self._tag}_{table}"

    def _register(self, table: str, df: DataFrame, tag_column: str) -> str:
        name = self._catalog_name(table)
        if table in self._registered:
            return name
        fields = [f for f in df.schema.fields if f.name != tag_column]
        tag_type = df.schema[tag_column].dataType.simpleString()
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        # Make sure the folder exists before it is named as a table location.
        df.limit(0).write.mode("append").partitionBy(tag_column).parquet(self.path(table))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({ddl}, `{tag_column}` {tag_type}) "
            f"USING parquet PARTITIONED BY (`{tag_column}`) LOCATION '{self.path(table)}'"
        )
        self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        self._registered.add(table)
        return name

    def ensure(self, table: str, schema, tag_column: str) -> None:
        """Create an empty table (folder and catalog entry) if it is missing."""
        with self._turn(table):
            self._register(table, self.spark.createDataFrame([], schema), tag_column)

    def replace(self, table: str, df: DataFrame, tag_column: str, tag_value) -> None:
        """Replace the rows of one tag value with ``df`` (which must carry only
        that tag value)."""
        view = f"clickscope_rows_{uuid.uuid4().hex[:12]}"
        payload = [f"`{c}`" for c in df.columns if c != tag_column]
        session = df.sparkSession  # a micro-batch frame lives in its own session
        df.where(F.col(tag_column) == F.lit(tag_value)).createOrReplaceTempView(view)
        try:
            with self._turn(table):
                name = self._register(table, df, tag_column)
                session.sql(
                    f"INSERT OVERWRITE TABLE {name} PARTITION (`{tag_column}` = {_sql_literal(tag_value)}) "
                    f"SELECT {', '.join(payload)} FROM {view}"
                )
        finally:
            session.catalog.dropTempView(view)

    def replace_many(self, table: str, df: DataFrame, tag_column: str, tag_values, keep: bool = True) -> None:
        """Replace the rows of every value in ``tag_values`` with those of
        ``df`` in one write. Values without rows in ``df`` are emptied.
        ``keep`` says whether to hold the rows while their tags are looked
        up; leave it off where they are many and cheap to read again."""
        values = sorted(set(tag_values))
        if not values:
            return
        with self._turn(table):
            self._register(table, df, tag_column)
        # Kept (memory, then disk) for the one write and the look-up of the
        # tags it held, so the rows are computed once; a lost block is
        # recomputed from the plan.
        rows = df.where(F.col(tag_column).isin(values))
        if keep:
            rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # By path: an insert into the table would take the option for nothing and empty all other tags.
            with self._turn(table), _side_by_side(df.sparkSession):
                rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(tag_column).parquet(self.path(table))
            present = {r[0] for r in rows.select(tag_column).distinct().collect()}
        finally:
            if keep:
                rows.unpersist()
        for value in values:
            if value not in present:
                self.replace(table, df.limit(0), tag_column, value)

    def replace_task(self, table: str, df: DataFrame, task_id: int) -> None:
        self.replace(table, df, "task_id", int(task_id))

    def read(self, table: str, columns: list[str]) -> DataFrame:
        """The whole table with its columns in ``columns`` order.

        The files are read with the registered table's schema, so the tag
        column keeps its declared type instead of one guessed from folder
        names.
        """
        reader = self.spark.read
        with self._turn(table):
            if self.spark.catalog.tableExists(self._catalog_name(table)):
                reader = reader.schema(self.spark.table(self._catalog_name(table)).schema)
            return reader.parquet(self.path(table)).select(*columns)

    def read_tag(self, table: str, columns: list[str], tag_column: str, tag_value) -> DataFrame:
        return self.read(table, columns).where(F.col(tag_column) == F.lit(tag_value))

    def read_task(self, table: str, columns: list[str], task_id: int) -> DataFrame:
        return self.read_tag(table, columns, "task_id", int(task_id))

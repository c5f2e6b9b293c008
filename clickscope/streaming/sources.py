"""Streaming reads of stored tables as arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickscope.runtime import table_path
from clickscope.sources.tables import bind_schema


def stream_table(spark: SparkSession, folder: str, name: str, schema: StructType,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files of table ``name`` in ``folder`` as a stream.

    A table is the folder ``<name>.parquet`` of part files, or loose files
    named ``<name>.parquet`` or ``<name>`` with a number (``<name>_001.parquet``).
    Rows are read with the declared schema and bound by name like in batch.
    """
    table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    files = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    is_folder = files.exists(table) and files.getFileStatus(table).isDirectory()
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    if is_folder:
        return bind_schema(reader.parquet(table_path(folder, name)), schema, name)
    reader = reader.option("pathGlobFilter", f"{name}{{,[-_.][0-9]*}}.parquet")
    return bind_schema(reader.parquet(folder), schema, name)

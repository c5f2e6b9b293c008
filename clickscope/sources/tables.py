"""Declared-schema scans of the stored tables.

Every reader binds columns by name, casts them to the declared type and
fails early, naming the column, when one is missing. Extra columns are left
out of the projection, so Catalyst never reads them from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickscope import schemas
from clickscope.runtime import table_path


class MissingColumnError(ValueError):
    """A stored table lacks a column its declared schema needs."""


def bind_schema(df: DataFrame, schema: StructType, table: str = "table") -> DataFrame:
    """Project ``df`` onto ``schema`` by name, casting each column.

    Raises :class:`MissingColumnError` naming the first absent column.
    """
    present = set(df.columns)
    for field in schema.fields:
        if field.name not in present:
            raise MissingColumnError(f"{table}: missing column '{field.name}'")
    return df.select(
        [F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables with its declared schema."""
    return bind_schema(spark.read.parquet(table_path(tables_dir, name)), schema, name)


def scan_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw action log, every row unchanged (repeats kept)."""
    return read_table(spark, tables_dir, "visit_actions", schemas.VISIT_ACTIONS)


def scan_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user dimension, keyed by user_id."""
    return read_table(spark, tables_dir, "shop_users", schemas.SHOP_USERS)


def scan_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_products", schemas.CATALOG_PRODUCTS)


def scan_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "city_areas", schemas.CITY_AREAS)


def scan_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "analysis_requests", schemas.ANALYSIS_REQUESTS)


def scan_ad_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ad_click_feed", schemas.AD_CLICK_FEED)

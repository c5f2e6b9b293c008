"""Declared schemas of the stored tables and of the typed intermediate rows.

Inputs are bound by column name and cast to these types, so a reordered or
widened file still reads, and a missing column fails before any work runs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING, LONG, INT = StringType(), LongType(), IntegerType()
LONGS = ArrayType(LongType())


def struct(*fields: tuple) -> StructType:
    """A schema of nullable columns from ``(name, type)`` pairs."""
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw action log: one row per search, click, order, payment or page view.
VISIT_ACTIONS = struct(
    ("date", STRING), ("user_id", LONG), ("session_id", STRING), ("page_id", LONG),
    ("action_time", STRING), ("search_keyword", STRING), ("click_category_id", LONG),
    ("click_product_id", LONG), ("order_category_ids", STRING), ("order_product_ids", STRING),
    ("pay_category_ids", STRING), ("pay_product_ids", STRING), ("city_id", LONG),
)

SHOP_USERS = struct(
    ("user_id", LONG), ("username", STRING), ("name", STRING), ("age", INT),
    ("professional", STRING), ("city", STRING), ("sex", STRING),
)

CATALOG_PRODUCTS = struct(("product_id", LONG), ("product_name", STRING), ("extend_info", STRING))

CITY_AREAS = struct(
    ("city_id", LONG), ("city_name", STRING), ("province", STRING), ("area", STRING),
    ("area_level", STRING),
)

ANALYSIS_REQUESTS = struct(
    ("task_id", LONG), ("task_name", STRING), ("create_time", STRING), ("start_time", STRING),
    ("finish_time", STRING), ("task_type", STRING), ("task_status", STRING), ("task_param", STRING),
)

AD_CLICK_FEED = struct(
    ("log_partition", INT), ("log_offset", LONG), ("received_at", TimestampType()),
    ("message", STRING),
)

# Typed action rows produced by normalize_actions.
TYPED_ACTIONS = struct(
    ("date", DateType()), ("user_id", LONG), ("session_id", STRING), ("page_id", LONG),
    ("action_time", TimestampNTZType()), ("search_keyword", STRING),
    ("click_category_id", LONG), ("click_product_id", LONG),
    ("order_category_ids", LONGS), ("order_product_ids", LONGS),
    ("pay_category_ids", LONGS), ("pay_product_ids", LONGS), ("city_id", LONG),
)

# Typed ad click parsed from one feed message.
AD_CLICK = struct(
    ("ts", TimestampType()), ("province", STRING), ("city", STRING), ("user_id", LONG),
    ("ad_id", LONG),
)

__all__ = [
    "AD_CLICK", "AD_CLICK_FEED", "ANALYSIS_REQUESTS", "BooleanType", "CATALOG_PRODUCTS",
    "CITY_AREAS", "SHOP_USERS", "TYPED_ACTIONS", "VISIT_ACTIONS", "struct",
]

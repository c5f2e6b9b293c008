"""Product clicks per area and the top products of each area."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.parse import json_object


def area_product_clicks(actions: DataFrame, cities: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Clicks per area and product, with the cities they came from, apart for each value of the action columns ``per``.

    The city table is a dimension joined by plain equi-joins: the planner
    broadcasts it when its measured size is under the broadcast threshold
    and shuffles otherwise. Rows with a NULL or unknown city drop out. The
    city list per group is a partial aggregate bounded by the number of
    cities.
    """
    city_dim = cities.select("city_id", "city_name", "area", "area_level")
    clicks = actions.where(F.col("click_product_id").isNotNull()).select(
        "city_id", F.col("click_product_id").alias("product_id"), *per
    )
    joined = clicks.join(city_dim, "city_id", "inner")
    grouped = joined.groupBy(*per, "area", "product_id").agg(
        F.count(F.lit(1)).alias("click_count"),
        F.collect_set(F.struct("city_id", "city_name")).alias("_cities"),
    )
    levels = city_dim.groupBy("area").agg(F.min("area_level").alias("area_level"))
    city_infos = F.array_join(
        F.transform(
            F.array_sort("_cities"),
            lambda c: F.concat(c["city_id"].cast("string"), F.lit(":"), c["city_name"]),
        ),
        ",",
    )
    return grouped.join(levels, "area", "left").select(
        *per, "area", "area_level", "product_id", city_infos.alias("city_infos"), "click_count"
    )


def product_status(extend_info):
    """The ``product_status`` field of the product's JSON text, as text
    (a number or a quoted value both give its digits); NULL when absent or
    the text is not JSON."""
    is_object = json_object(extend_info, "map<string,string>").isNotNull()
    return F.when(is_object, F.get_json_object(extend_info, "$.product_status"))


def area_top_products(clicks: DataFrame, products: DataFrame, k: int = 3, per: tuple[str, ...] = (),
                      ranked: bool = False) -> DataFrame:
    """The ``k`` most-clicked products per area (ties by product id), and per
    value of the columns ``per``, with product name and status and, if
    ``ranked``, their rank. The rank bound is a constant, so each map task
    keeps only its best ``k`` rows per area before the shuffle."""
    order = Window.partitionBy(*per, "area").orderBy(F.desc("click_count"), F.asc("product_id"))
    top = clicks.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= int(k))
    details = products.select(
        "product_id", "product_name", product_status(F.col("extend_info")).alias("product_status")
    )
    return top.join(details, "product_id", "left").select(
        *per, "area", "area_level", "product_id", "city_infos", "click_count", "product_name", "product_status",
        *([F.col("_rank").cast("int").alias("rank")] if ranked else []),
    )


# DuckDB SQL for area_product_clicks over typed actions ({actions}).
AREA_PRODUCT_CLICKS_SQL = """
WITH a AS (SELECT * FROM ({actions}) WHERE click_product_id IS NOT NULL),
j AS (SELECT c.area, a.click_product_id AS product_id, c.city_id, c.city_name
      FROM a JOIN city_areas c ON a.city_id = c.city_id),
lv AS (SELECT area, min(area_level) AS area_level FROM city_areas GROUP BY area),
g AS (SELECT area, product_id, count(*) AS click_count,
             list_sort(list_distinct(list({{'city_id': city_id, 'city_name': city_name}}))) AS cities
      FROM j GROUP BY area, product_id)
SELECT g.area, lv.area_level, g.product_id,
       array_to_string(list_transform(g.cities, lambda x: CAST(x.city_id AS VARCHAR) || ':' || x.city_name), ',') AS city_infos,
       g.click_count
FROM g LEFT JOIN lv ON g.area = lv.area
"""

# DuckDB SQL for area_top_products; {area_clicks} is the area product clicks SQL.
AREA_TOP_PRODUCTS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY area ORDER BY click_count DESC, product_id) AS rn
           FROM ({area_clicks}))
SELECT r.area, r.area_level, r.product_id, r.city_infos, r.click_count, p.product_name,
       CASE WHEN json_valid(p.extend_info) THEN json_extract_string(p.extend_info, '$.product_status') END
         AS product_status
FROM r LEFT JOIN catalog_products p ON r.product_id = p.product_id
WHERE r.rn <= 3
"""

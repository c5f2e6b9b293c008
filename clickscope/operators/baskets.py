"""Products ordered together in one session."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_PRODUCTS = 200


def products_ordered_together(actions: DataFrame, k: int = 10, block: int = BLOCK_PRODUCTS, checkpoint=None) -> DataFrame:
    """Per product, the ``k`` products that most baskets hold with it.

    A basket is the set of products that a session ordered. Baskets of more
    than ``block`` products are cut into blocks by a hash, and each pair of
    blocks is a row of its own, dealt to any task: no task or row holds all
    pairs of a large basket, and none is left out. Every pair is counted once
    and mirrored afterwards. ``checkpoint`` (a DataFrame -> DataFrame
    function) computes the baskets once for all their uses.
    """
    items = actions.where(F.col("session_id").isNotNull() & F.col("order_product_ids").isNotNull()).select(
        "session_id", F.explode("order_product_ids").alias("product_id")).distinct()
    if checkpoint is not None:
        items = checkpoint(items)
    sizes = items.groupBy("session_id").agg(F.ceil(F.count("*") / block).alias("blocks"))
    parts = items.join(sizes, "session_id").withColumn("part", F.pmod(F.xxhash64("product_id"), F.col("blocks"))).groupBy(
        "session_id", "part").agg(F.max("blocks").alias("blocks"), F.collect_list("product_id").alias("products"))
    inside = parts.select("products", F.explode("products").alias("x")).select(
        "x", F.explode(F.filter("products", lambda p: p > F.col("x"))).alias("y"))
    large = parts.where("blocks > 1").select("session_id", "part", "products")
    across = large.join(large.select("session_id", F.col("part").alias("other_part"), F.col("products").alias("others")), "session_id").where(
        "part < other_part").repartition("session_id", "part", "other_part").select(F.explode("products").alias("x"), "others").select(
        "x", F.explode("others").alias("y")).select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"))
    together = inside.union(across).groupBy("x", "y").agg(F.count("*").alias("together_sessions"))
    both = together.select(F.inline(F.array(
        F.struct(F.col("x").alias("product_id"), F.col("y").alias("other_product_id"), "together_sessions"),
        F.struct(F.col("y").alias("product_id"), F.col("x").alias("other_product_id"), "together_sessions"))))
    order = Window.partitionBy("product_id").orderBy(F.desc("together_sessions"), "other_product_id")
    top = both.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= int(k))
    held = items.groupBy("product_id").agg(F.count("*").alias("baskets"))
    baskets = items.agg(F.count_distinct("session_id")).first()[0]
    return top.join(held, "product_id").join(held.toDF("other_product_id", "other_baskets"), "other_product_id").select(
        "product_id", "other_product_id", "together_sessions", (F.col("together_sessions") / F.col("baskets")).alias("confidence"),
        (F.col("together_sessions") * F.lit(baskets) / (F.col("baskets") * F.col("other_baskets"))).alias("lift"), "rank")


# DuckDB SQL for products_ordered_together over typed actions ({actions}), top {k}.
PRODUCTS_ORDERED_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT session_id, unnest(order_product_ids) AS p FROM ({actions}) WHERE order_product_ids IS NOT NULL),
h AS (SELECT p, count(*) AS n FROM i GROUP BY p), b AS (SELECT count(DISTINCT session_id) AS n FROM i),
t AS (SELECT a.p AS x, o.p AS y, count(*) AS n FROM i a JOIN i o ON a.session_id = o.session_id AND a.p <> o.p GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY x ORDER BY n DESC, y) AS INTEGER) AS rank FROM t)
SELECT x AS product_id, y AS other_product_id, r.n AS together_sessions, r.n / hx.n AS confidence,
       r.n * b.n / (hx.n * hy.n) AS lift, rank
FROM r JOIN h hx ON hx.p = r.x JOIN h hy ON hy.p = r.y CROSS JOIN b WHERE rank <= {k}
"""

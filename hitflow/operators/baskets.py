"""Products that customers buy in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitflow.functions.extract import revenue_col
from hitflow.schema import ORDER_PAGE


def products_bought_together(hits: DataFrame, order_page: str = ORDER_PAGE) -> DataFrame:
    """Pairs of products that share an order: orders with both, with each one, and the lift.

    A lift above 1 means that the two meet more often than two unrelated products would. Every order
    with a readable revenue counts, wherever its visitor came from. A product counts once for each
    order, by its name as written; ``product_a`` is the lower one.

    Orders of the same products are counted first, so a common basket is taken apart only once.
    """
    names = F.transform(F.split("product_list", ","), lambda item: F.get(F.split(item, ";"), 1))
    baskets = (
        hits.where((F.col("pagename") == order_page) & revenue_col("product_list").isNotNull())
        .groupBy(F.array_sort(F.array_distinct(names)).alias("products"))
        .agg(F.count("*").alias("times"))
    )
    each = baskets.select("times", "products", F.posexplode("products").alias("place", "product"))
    sold = each.groupBy("product").agg(F.sum("times").alias("sold"))
    others = F.slice("products", F.col("place") + 2, F.size("products"))
    pairs = (
        each.select("times", F.col("product").alias("product_a"), F.explode(others).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.sum("times").alias("orders"))
    )
    total = baskets.select(F.sum("times").cast("double")).scalar()
    share = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        pairs.join(sold.select(F.col("product").alias("product_a"), F.col("sold").alias("orders_a")), "product_a")
        .join(sold.select(F.col("product").alias("product_b"), F.col("sold").alias("orders_b")), "product_b")
        .select("product_a", "product_b", "orders", "orders_a", "orders_b")
        .withColumn("lift", F.col("orders") * total / share)
    )

"""Which products customers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_root

#: An order with more products than this is paired in blocks of about so many, each in a task of its own.
BLOCK_PRODUCTS = 1000


def products_bought_together(items: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Each pair of products that some order contains: product_a, product_b (the greater id), orders_together and lift.

    ``lift`` is how often the pair occurs compared with chance: orders_together times all orders, divided by the
    orders of one and of the other. Repeated items of an order count once. Each order travels once, as one row with all
    its products, and is paired where that row lies. Only a very large order is cut into blocks of products, and each
    pair of blocks is one group of a join.
    """
    baskets = items.where("order_id is not null").groupBy("order_id").agg(F.collect_set("product_id").alias("_products"))
    checkpoint_root(items.sparkSession)
    baskets = baskets.checkpoint()  # all pairs and all counts come from here
    large = F.size("_products") > block_products
    each = baskets.where(~large).select(F.explode("_products").alias("product_a"), "_products")
    pairs = each.select("product_a", F.explode("_products").alias("product_b")).where("product_a < product_b")
    pairs = pairs.union(_pairs_by_block(baskets.where(large), block_products))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))

    orders = baskets.select(F.count("*").alias("_orders"))
    of_product = baskets.select(F.explode("_products").alias("product_id")).groupBy("product_id").agg(F.count("*").cast("double").alias("_n"))
    for side in ("a", "b"):
        counted = counted.join(of_product.toDF(f"product_{side}", f"_n_{side}"), f"product_{side}")
    lift = F.col("orders_together") * F.col("_orders") / (F.col("_n_a") * F.col("_n_b"))
    return counted.join(F.broadcast(orders)).select("product_a", "product_b", "orders_together", lift.alias("lift"))  # one row


def _pairs_by_block(baskets: DataFrame, block_products: int) -> DataFrame:
    """product_a and product_b of each pair in ``baskets``, with a group of the join for each two blocks of an order."""
    blocks = F.ceil(F.size("_products") / block_products).cast("int")
    cut = baskets.select("order_id", blocks.alias("_blocks"), F.explode("_products").alias("product_id"))
    cut = cut.withColumn("_block", F.pmod(F.xxhash64("product_id"), "_blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    sides = cut.select("order_id", "product_id", "_block", other.alias("_other"))
    sides = sides.select("order_id", "product_id", "_block", F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high"))
    # A few bytes make very many pairs here; with a given number, partitions aren't merged for having few bytes.
    partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sides = sides.repartition(partitions, "order_id", "_low", "_high")

    a, b = sides.withColumnsRenamed({"product_id": "product_a", "_block": "_a"}), sides.withColumnsRenamed({"product_id": "product_b", "_block": "_b"})
    # Two products of one block also meet where it is paired with others; only the block's own group counts them.
    once = (F.col("_low") == F.col("_high")) | (F.col("_a") != F.col("_b"))
    return a.join(b, ["order_id", "_low", "_high"]).where((F.col("product_a") < F.col("product_b")) & once).select("product_a", "product_b")

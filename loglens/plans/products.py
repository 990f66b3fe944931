"""Products in orders and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.ranking import top_n_per_group


def order_payment_gaps(actions: DataFrame) -> DataFrame:
    """``user_id, product_id, ordered, paid`` where a user ordered and paid for a product a different number of times."""

    def listed(ids: str, ordered: int):
        return F.transform(F.coalesce(ids, F.array().cast("array<string>")), lambda p: F.struct(p.alias("product_id"), F.lit(ordered).alias("is_order")))

    entries = actions.select("user_id", F.inline(F.concat(listed("order_product_ids", 1), listed("pay_product_ids", 0))))
    counts = entries.groupBy("user_id", "product_id").agg(
        F.count_if(F.col("is_order") == 1).alias("ordered"), F.count_if(F.col("is_order") == 0).alias("paid")
    )
    return counts.filter(F.col("ordered") != F.col("paid"))


def also_bought(actions: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products whose buyers overlap most with each product's own.

    ``product_id, rank, other_id, common, overlap``: the overlap is the share
    of users who bought both among those who bought either. Each user gives
    one row per pair of their distinct products, at most the square of the
    catalogue, and pairs are counted in each task before the shuffle.
    """
    bought = actions.select("user_id", F.explode("pay_product_ids").alias("product_id")).distinct()
    other = bought.select("user_id", F.col("product_id").alias("other_id"))
    common = bought.join(other, "user_id").filter(F.col("product_id") < F.col("other_id")).groupBy("product_id", "other_id").agg(F.count(F.lit(1)).alias("common"))
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    both = common.join(buyers, "product_id").join(buyers.select(F.col("product_id").alias("other_id"), F.col("buyers").alias("other_buyers")), "other_id")
    rated = both.withColumn("overlap", F.col("common") / (F.col("buyers") + F.col("other_buyers") - F.col("common")))
    ways = F.array(F.struct(F.col("product_id").alias("product_id"), F.col("other_id").alias("other_id")), F.struct(F.col("other_id").alias("product_id"), F.col("product_id").alias("other_id")))
    mirrored = rated.select(F.inline(ways), "common", "overlap")
    return top_n_per_group(mirrored, ["product_id"], [F.desc("overlap"), F.asc("other_id")], n).select("product_id", "rank", "other_id", "common", "overlap")

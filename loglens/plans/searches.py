"""What visitors search for: orders that follow a search, and spellings of the same keyword."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.asof import with_last_before
from loglens.operators.components import component_roots
from loglens.session import shared_dir

LEAST_CHARS = 4


def _digest(text: Column | str) -> Column:
    return F.sha2(text, 256)


def search_order_attribution(actions: DataFrame) -> DataFrame:
    """``keyword, searches, orders``: each order counts for the last search on an earlier line of its session.

    Orders without one are counted in a row without a keyword.
    """
    ordered = F.col("order_category_ids").isNotNull()
    lines = actions.select("line_id", "session_id", "action_time", "search_keyword", ordered.alias("ordered"))
    credited = with_last_before(
        lines.filter(F.col("ordered") | F.col("search_keyword").isNotNull()), "session_id", "action_time", ["line_id"], "search_keyword", "searched_before"
    )
    search = F.when(F.col("search_keyword").isNotNull(), F.struct(F.col("search_keyword").alias("keyword"), F.lit(1).alias("searches"), F.lit(0).alias("orders")))
    order = F.when(F.col("ordered"), F.struct(F.col("searched_before").alias("keyword"), F.lit(0).alias("searches"), F.lit(1).alias("orders")))
    counted = credited.select(F.inline(F.array_compact(F.array(search, order))))
    return counted.groupBy("keyword").agg(F.sum("searches").alias("searches"), F.sum("orders").alias("orders"))


def _links(keywords: DataFrame) -> DataFrame:
    """Pairs of keywords one edit apart, as digests, enough to connect all that are.

    What is left of a keyword without one character is its key. Keywords with
    the same key at the same place differ in that character; a keyword equal to
    a key lacks one. Each is linked to one keyword of the key, not to all. A
    keyword has as many keys as characters, so rows hold its digest, not itself.
    """
    # a few long keywords have most of the keys
    spread = keywords.repartition(keywords.sparkSession.sparkContext.defaultParallelism)
    keyed = spread.select("keyword", _digest("keyword").alias("a"), F.explode(F.sequence(F.lit(1), F.length("keyword"))).alias("place"))
    rest = F.concat(F.substring("keyword", F.lit(1), F.col("place") - 1), F.substring("keyword", F.col("place") + 1, F.length("keyword")))
    keyed = keyed.select("a", "place", _digest(rest).alias("key")).checkpoint()
    replaced = keyed.groupBy("key", "place").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    shorter = keywords.select(_digest("keyword").alias("key")).withColumn("b", F.col("key"))
    return keyed.join(replaced, ["key", "place"]).select("a", "b").unionByName(keyed.join(shorter, "key").select("a", "b")).distinct()


def keyword_spellings(actions: DataFrame) -> DataFrame:
    """``keyword, searches, spelling``: the most searched keyword among those linked by single typing errors.

    An error inserts, deletes or replaces one character of a keyword with at
    least four, and leaves at least four. Of equally searched keywords the
    first by code points is the spelling.
    """
    counts = actions.filter(F.col("search_keyword").isNotNull()).groupBy(F.col("search_keyword").alias("keyword")).agg(F.count("*").alias("searches"))
    shared_dir(actions.sparkSession)
    counts = counts.withColumn("node", _digest("keyword")).checkpoint()
    roots = component_roots(_links(counts.select("keyword").filter(F.length("keyword") >= LEAST_CHARS)))
    grouped = counts.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    best = grouped.groupBy("root").agg(F.min(F.struct((-F.col("searches")).alias("rank"), "keyword"))["keyword"].alias("spelling"))
    return grouped.join(best, "root").select("keyword", "searches", "spelling")

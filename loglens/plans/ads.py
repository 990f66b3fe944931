"""Ad impression rankings per city key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.ranking import ranked_lists, top_n_per_group
from loglens.sources.ads import parse_ads, parse_ads_timed

MILLIS_PER_DAY = 86_400_000


def top_ads_per_city(lines: DataFrame, n: int = 3) -> DataFrame:
    """The n ads with most hits in each city key (ties by ad id as text)."""
    hits = parse_ads(lines).groupBy("group_key", "ad_id").agg(F.count(F.lit(1)).alias("hits"))
    ranked = top_n_per_group(hits, ["group_key"], [F.desc("hits"), F.asc("ad_id")], n)
    return ranked.select("group_key", "rank", "ad_id", "hits")


def top_ads_per_city_lists(lines: DataFrame, n: int = 3) -> DataFrame:
    """The same selection as one ordered ``top`` list of (ad_id, hits) per city key."""
    return ranked_lists(top_ads_per_city(lines, n), ["group_key"], ["ad_id", "hits"])


def utc_day(millis):
    """``yyyy-MM-dd`` of epoch milliseconds, in UTC whatever the session time zone."""
    days = F.floor(millis.cast("decimal(20,0)") / F.lit(MILLIS_PER_DAY)).try_cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd")


def daily_city_ad_hits(lines: DataFrame) -> DataFrame:
    """Impressions per (UTC day, city key, ad)."""
    timed = parse_ads_timed(lines).filter(F.col("millis").isNotNull())
    return timed.groupBy(utc_day(F.col("millis")).alias("day"), "group_key", "ad_id").agg(
        F.count(F.lit(1)).alias("hits")
    )


def ad_daily_reach(lines: DataFrame) -> DataFrame:
    """Per ad and UTC day: impressions, distinct users, and users who had not seen the ad on an earlier day."""
    timed = parse_ads_timed(lines).filter(F.col("millis").isNotNull())
    seen = timed.groupBy("ad_id", "user", utc_day(F.col("millis")).alias("day")).agg(F.count(F.lit(1)).alias("hits"))
    first = F.min("day").over(Window.partitionBy("ad_id", "user"))
    return seen.withColumn("first", first).groupBy("ad_id", "day").agg(
        F.sum("hits").alias("impressions"), F.count(F.lit(1)).alias("reach"), F.count_if(F.col("day") == F.col("first")).alias("new_reach")
    )


def ad_trend(lines: DataFrame, length_ms: int = 3_600_000, step_ms: int = 600_000) -> DataFrame:
    """``window_start, ad_id, hits``: impressions per ad in windows that move on by ``step_ms``.

    Windows start at multiples of ``step_ms`` and exclude their end.
    ``length_ms`` must be a multiple of ``step_ms``.
    """
    timed = parse_ads_timed(lines).filter(F.col("millis").isNotNull())
    latest = F.try_subtract(F.col("millis"), F.pmod("millis", F.lit(step_ms)))
    starts = F.array(*[F.try_subtract(latest, F.lit(back)) for back in range(0, length_ms, step_ms)])
    placed = timed.select(F.explode(starts).alias("window_start"), "ad_id").filter(F.col("window_start").isNotNull())
    return placed.groupBy("window_start", "ad_id").agg(F.count(F.lit(1)).alias("hits"))

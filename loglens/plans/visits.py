"""Visits and load over time, found from the times of lines alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.time import MINUTES_A_DAY, calendar_date, seconds, written_minute

VISIT_GAP = 1800
SKETCH_BITS = 14
UNUSUAL_SPREADS = 5
HOURS_A_WEEK = 168


def user_visits(actions: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """A user's lines cut where more than ``gap`` seconds (60 at least) pass without one.

    ``user_id, visit, first_time, last_time, actions, sessions``. Lines are
    summed up per user and minute first, since no visit ends within a minute;
    so a user with a large share of all lines has few rows to put in order.
    """
    if gap < 60:
        raise ValueError("gap must be at least 60 seconds")
    times = actions.select("user_id", "session_id", "action_time", seconds("action_time").alias("second")).filter(F.col("second").isNotNull())
    parts = times.groupBy("user_id", F.floor(F.col("second") / 60).alias("minute"), "session_id").agg(
        F.min("second").alias("first"), F.max("second").alias("last"), F.min("action_time").alias("first_time"), F.max("action_time").alias("last_time"), F.count("*").alias("actions")
    )
    of_user = Window.partitionBy("user_id").orderBy("minute")
    minutes = parts.groupBy("user_id", "minute").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    starts = minutes.withColumn("starts", F.coalesce(F.col("first") - F.lag("last").over(of_user) > gap, F.lit(True)).cast("bigint"))
    visits = starts.select("user_id", "minute", F.sum("starts").over(of_user).alias("visit"))
    return parts.join(visits, ["user_id", "minute"]).groupBy("user_id", "visit").agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"), F.sum("actions").alias("actions"), F.count_distinct("session_id").alias("sessions")
    )


def concurrent_sessions(actions: DataFrame) -> DataFrame:
    """``minute, sessions`` for each minute in which at least one session is open.

    A session is open from the minute of its first time to that of its last.
    Openings less closings are summed within days, and across days from one
    number each.
    """
    times = actions.select("session_id", F.floor(seconds("action_time") / 60).alias("minute")).filter(F.col("minute").isNotNull())
    spans = times.groupBy("session_id").agg(F.min("minute").alias("first"), F.max("minute").alias("last"))
    opened = F.struct(F.col("first").alias("minute"), F.lit(1).alias("change"))
    closed = F.struct((F.col("last") + 1).alias("minute"), F.lit(-1).alias("change"))
    changes = spans.select(F.inline(F.array(opened, closed))).groupBy("minute").agg(F.sum("change").alias("change")).withColumn("day", F.floor(F.col("minute") / MINUTES_A_DAY))
    by_day = Window.orderBy("day")
    days = changes.groupBy("day").agg(F.sum("change").alias("change"), F.min("minute").alias("first")).select(
        "day",
        (F.sum("change").over(by_day) - F.col("change")).alias("before"),
        F.lead("first").over(by_day).alias("next_day"),
    )
    within = Window.partitionBy("day").orderBy("minute")
    steps = changes.join(days, "day").select(
        "minute",
        (F.col("before") + F.sum("change").over(within)).alias("sessions"),
        F.coalesce(F.lead("minute").over(within), "next_day").alias("until"),
    )
    day_starts = steps.filter("sessions > 0").select("sessions", "until", F.explode(F.sequence("minute", F.col("until") - 1, F.lit(MINUTES_A_DAY))).alias("start"))
    minutes = day_starts.select("sessions", F.explode(F.sequence("start", F.least(F.col("start") + MINUTES_A_DAY, "until") - 1)).alias("minute"))
    return minutes.select(written_minute(F.col("minute")).alias("minute"), "sessions")


def unusual_hours(actions: DataFrame) -> DataFrame:
    """Hours whose number of lines is far from the median of the same hour in other weeks.

    ``hour, lines, usual, unusual``. Hours between the first and the last line
    count, also without lines; those without another week are left out.
    """
    hour = F.floor(seconds("action_time") / 3600)
    counts = actions.select(hour.alias("hour")).filter(F.col("hour").isNotNull()).groupBy("hour").agg(F.count("*").alias("lines"))
    span = counts.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).filter(F.col("first").isNotNull())
    hours = span.select(F.explode(F.sequence("first", "last")).alias("hour")).join(counts, "hour", "left").select("hour", F.coalesce("lines", F.lit(0)).alias("lines"))
    same = hours.groupBy((F.col("hour") % HOURS_A_WEEK).alias("slot")).agg(F.sort_array(F.collect_list(F.struct("lines", "hour"))).alias("weeks")).filter(F.size("weeks") > 1)
    ranked = same.select("weeks", F.size("weeks").alias("n"), F.posexplode("weeks").alias("rank", "own"))

    def other(place):
        """The value at a place in the order of all others."""
        return F.get("weeks", F.when(place < F.col("rank"), place).otherwise(place + 1))["lines"]

    low, high = F.floor((F.col("n") - 2) / 2).cast("int"), F.floor((F.col("n") - 1) / 2).cast("int")
    usual = ranked.select("own.hour", "own.lines", ((other(low) + other(high)) / 2).alias("usual")).withColumn("deviation", F.abs(F.col("lines") - F.col("usual")))
    spread = usual.agg(F.median("deviation").alias("spread"))
    written = F.substring(written_minute(F.col("hour") * 60), 1, 13)
    return usual.join(F.broadcast(spread)).select(written.alias("hour"), "lines", "usual", (F.col("deviation") > UNUSUAL_SPREADS * F.col("spread")).alias("unusual"))


def store_daily_users(actions: DataFrame, path: str) -> None:
    """Writes one sketch of each date's users to the new folder ``path``: ``date, users``."""
    dated = actions.select(calendar_date("date").alias("date"), "user_id").filter(F.col("date").isNotNull())
    dated.groupBy("date").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users")).write.parquet(path)


def users_by_date_range(spark: SparkSession, path: str) -> DataFrame:
    """Estimated users between any two dates, from sketches written by :func:`store_daily_users` alone.

    ``first_date, last_date, users``. For each first date, the sketches of the
    following dates are merged one after the other.
    """
    days = spark.read.parquet(path)
    ranges = days.select(F.col("date").alias("first_date")).join(days, F.col("first_date") <= F.col("date"))
    so_far = Window.partitionBy("first_date").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    users = F.hll_sketch_estimate(F.hll_union_agg("users").over(so_far))
    return ranges.select(F.col("first_date").cast("string"), F.col("date").cast("string").alias("last_date"), users.alias("users"))

"""Streaming jobs over arriving log files.

* Running aggregates (category counts, page visits, words, dwell totals, ad
  hits) keep their totals in Spark's state store; each micro-batch appends the
  rows that it changed. Reading a result takes the newest row of each key and
  ranks or filters with the same batch functions as the batch jobs.
* Per-line outputs (typed action table with its quarantine, report triage) go
  through Spark's file sink, which lists each line's file once.
* Daily counts use an event-time watermark: a day stays open while lines up to
  ``late_days`` late can still arrive, then its state is dropped, so state
  stays bounded however long the stream runs.
* Page conversion stores the parsed lines and, per batch, counts the page steps
  around the new lines before and after adding them; the difference is appended
  as a small delta, so a late line that splits an earlier step is accounted for
  exactly.
* The ad blacklist keeps what it has counted per user and day in a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.operators.counting import kind_events, sum_counters, sum_kinds
from loglens.operators.ranking import top_k, top_n_per_group
from loglens.operators.sessions import MINUTE_PREFIX
from loglens.plans.ads import ad_trend as trend
from loglens.plans.ads import utc_day
from loglens.plans.funnel import FUNNEL, conversion_from_pair_counts, page_pair_counts, page_successors
from loglens.sources.actions import parse_actions, quarantine_actions
from loglens.sources.ads import parse_ads, parse_ads_timed
from loglens.sources.dwell import parse_dwell
from loglens.sources.reports import triage
from loglens.sources.text import words
from loglens.streaming.tables import append_batch, each_batch, stored

LINE_SCHEMA = "line_id bigint, file_name string, value string"
DAY_PREFIX = 10


def line_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None, recursive: bool = True
) -> DataFrame:
    """A stream of line-table rows from Parquet files arriving in ``folder`` (and its subfolders)."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", str(recursive).lower())
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def publish_changes(
    aggregate: DataFrame, keys: Sequence[str], out_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Run a streaming aggregate by ``keys``; after every batch publish the rows that it changed."""

    def handle(updates: DataFrame, batch_id: int) -> None:
        values = [c for c in updates.columns if c not in keys]
        append_batch(updates.select(F.struct(*keys).alias("key"), *values), batch_id, out_root)

    return each_batch(aggregate, handle, checkpoint, "update", trigger)


def latest_result(spark: SparkSession, out_root: str) -> DataFrame | None:
    """The whole result of :func:`publish_changes` as of the last batch: the newest row of each key."""
    changes = stored(spark, out_root)
    if changes is None:
        return None
    values = [c for c in changes.columns if c not in ("key", "batch")]
    newest = changes.groupBy("key").agg(*[F.max_by(c, "batch").alias(c) for c in values])
    return newest.select("key.*", *values)


def append_rows(rows: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None, partitions: Sequence[str] = ()) -> StreamingQuery:
    """Append the rows of a stream to the Parquet table ``out_root``, each exactly once."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).partitionBy(*partitions)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(out_root)


# The jobs


QUARANTINE_COLUMNS = ("file_name", "value", "reason")


def load_action_log(lines: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every line to one table in two parts: valid lines with typed columns, the others with the reason.

    :func:`loaded_actions` and :func:`quarantined_actions` read the parts.
    """
    typed, broken = parse_actions(lines).withColumn("part", F.lit("typed")), quarantine_actions(lines).withColumn("part", F.lit("quarantine"))
    return append_rows(typed.unionByName(broken, allowMissingColumns=True), out_root, checkpoint, trigger, ["part"])


def loaded_actions(spark: SparkSession, out_root: str) -> DataFrame | None:
    """The typed table of :func:`load_action_log`."""
    table = stored(spark, out_root)
    return table and table.filter("part = 'typed'").drop("part", *QUARANTINE_COLUMNS)


def quarantined_actions(spark: SparkSession, out_root: str) -> DataFrame | None:
    """The invalid lines of :func:`load_action_log`."""
    table = stored(spark, out_root)
    return table and table.filter("part = 'quarantine'").select("line_id", *QUARANTINE_COLUMNS)


def report_triage(lines: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the triage status of every arriving report line to the table ``out_root``."""
    return append_rows(triage(lines), out_root, checkpoint, trigger)


def category_counts(lines: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running exclusive click, order and pay counts per category."""
    counts = sum_kinds(kind_events(parse_actions(lines), exclusive=True), ["category_id"])
    return publish_changes(counts, ["category_id"], out_root, checkpoint, trigger)


def hot_categories_result(spark: SparkSession, out_root: str, k: int = 10) -> DataFrame | None:
    """Current top k categories by clicks, orders, pays from :func:`category_counts`."""
    counts = latest_result(spark, out_root)
    order = [F.desc("clicks"), F.desc("orders"), F.desc("pays"), F.asc("category_id")]
    return counts and top_k(counts, order, k).select("category_id", "clicks", "orders", "pays", "rank")


def page_visits(lines: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running count of valid action lines per page."""
    visits = parse_actions(lines).groupBy("page_id").agg(F.count(F.lit(1)).alias("visits"))
    return publish_changes(visits, ["page_id"], out_root, checkpoint, trigger)


def word_count(lines: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running word frequencies."""
    counts = words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return publish_changes(counts, ["word"], out_root, checkpoint, trigger)


def dwell_totals(
    lines: DataFrame, out_root: str, checkpoint: str, needle: str = "female", trigger: dict | None = None
) -> StreamingQuery:
    """Running total minutes per name on lines containing ``needle``."""
    kept = lines.filter(F.col("value").contains(needle))
    totals = parse_dwell(kept).groupBy("name").agg(F.sum(F.col("minutes").cast("bigint")).alias("total"))
    return publish_changes(totals, ["name"], out_root, checkpoint, trigger)


def dwell_over_threshold_result(spark: SparkSession, out_root: str, threshold: int = 120) -> DataFrame | None:
    """Names whose current total of :func:`dwell_totals` is above ``threshold``."""
    totals = latest_result(spark, out_root)
    return totals and totals.filter(F.col("total") > F.lit(threshold))


def ad_hits(lines: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running impressions per city key and ad."""
    hits = parse_ads(lines).groupBy("group_key", "ad_id").agg(F.count(F.lit(1)).alias("hits"))
    return publish_changes(hits, ["group_key", "ad_id"], out_root, checkpoint, trigger)


def top_ads_per_city_result(spark: SparkSession, out_root: str, n: int = 3) -> DataFrame | None:
    """Current top n ads per city key from :func:`ad_hits`."""
    hits = latest_result(spark, out_root)
    ranked = hits and top_n_per_group(hits, ["group_key"], [F.desc("hits"), F.asc("ad_id")], n)
    return ranked and ranked.select("group_key", "rank", "ad_id", "hits")


def ad_trend(lines: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Impressions per ad in the hour from every full ten minutes; late lines still count."""
    return publish_changes(trend(lines), ["window_start", "ad_id"], out_root, checkpoint, trigger)


def ad_blacklist(lines: DataFrame, out_root: str, checkpoint: str, limit: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Blacklist users at their first line beyond ``limit`` in one UTC day and pass on all lines before it.

    Batches must arrive in ``line_id`` order. :func:`passed_ads` reads the lines
    passed on, :func:`blacklisted_users` the users. At most ``limit`` lines of a
    user and day can pass, so only the first few of each leave their task; the
    others are merely counted, however many lines a user has.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        timed = parse_ads_timed(batch).filter(F.col("millis").isNotNull())
        ads = timed.select("*", F.struct(F.col("user").alias("user_id"), utc_day(F.col("millis")).alias("day")).alias("key")).persist()
        first = ads.withColumn("place", F.row_number().over(Window.partitionBy("key").orderBy("line_id"))).filter(F.col("place") <= limit + 1)
        counted = stored(spark, f"{out_root}/users")
        if counted is None:
            first = first.withColumns({"before": F.lit(0), "out": F.lit(False)})
        else:
            counted = counted.filter(F.col("batch") < batch_id)
            low, high = ads.agg(F.min("key.day"), F.max("key.day")).first()
            near = counted.filter(F.col("day").between(low, high) | F.col("day").isNull()).distinct()
            before = near.groupBy(F.struct("user_id", "day").alias("key")).agg(F.sum("passed").alias("before"))
            out = counted.filter(F.col("line_id").isNotNull()).select(F.col("user_id").alias("user"), F.lit(True).alias("out")).distinct()
            first = first.join(before, "key", "left").join(out, "user", "left").fillna({"before": 0, "out": False})
        beyond = F.when(~F.col("out") & (F.col("place") + F.col("before") == limit + 1), F.col("line_id"))
        judged = first.withColumn("cut", F.min(beyond).over(Window.partitionBy("user")))
        judged = judged.withColumn("passes", ~F.col("out") & (F.col("cut").isNull() | (F.col("line_id") < F.col("cut")))).persist()
        append_batch(judged.filter("passes").select(*timed.columns), batch_id, f"{out_root}/passed")
        kept = judged.groupBy("key").agg(F.count_if("passes").alias("passed"), F.min(F.when(F.col("line_id") == F.col("cut"), F.col("line_id"))).alias("line_id"))
        users = ads.groupBy("key").agg(F.count("*").alias("lines")).join(kept, "key")
        append_batch(users.select("key.*", "passed", (F.col("lines") - F.col("passed")).alias("dropped"), "line_id"), batch_id, f"{out_root}/users")
        judged.unpersist()
        ads.unpersist()

    return each_batch(lines, handle, checkpoint, "append", trigger)


def passed_ads(spark: SparkSession, out_root: str) -> DataFrame | None:
    """The ad lines that :func:`ad_blacklist` passed on."""
    table = stored(spark, f"{out_root}/passed")
    return table and table.drop("batch").dropDuplicates(["line_id"])


def blacklisted_users(spark: SparkSession, out_root: str) -> DataFrame | None:
    """``user_id, day, line_id, dropped``: the line that blacklisted each user, and their lines from it on."""
    counted = stored(spark, f"{out_root}/users")
    if counted is None:
        return None
    users = counted.distinct().groupBy("user_id").agg(F.min_by("day", "line_id").alias("day"), F.min("line_id").alias("line_id"), F.sum("dropped").alias("dropped"))
    return users.filter(F.col("line_id").isNotNull())


def daily_category_counts(
    lines: DataFrame, out_root: str, checkpoint: str, late_days: int = 3, trigger: dict | None = None
) -> StreamingQuery:
    """Per-day category counts, each day kept open for lines up to ``late_days`` late.

    The event time is the start of the recorded day, but never later than the
    day of the folder the line arrived in (``dt=`` in its file name): a damaged
    future date cannot push the watermark ahead and make later lines look late.
    The watermark delay is ``late_days + 1`` days, so a line recorded on day D
    and arriving on day D + late_days is still counted. The result is read with
    :func:`daily_counts_result`.
    """
    arrival = F.try_to_timestamp(F.regexp_extract(F.col("file_name"), r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), F.lit("yyyy-MM-dd"))
    actions = parse_actions(lines, keep=["file_name"]).withColumn(
        "_day", F.least(F.try_to_timestamp(F.col("date"), F.lit("yyyy-MM-dd")), arrival)
    )
    events = kind_events(actions, exclusive=True, keep=["_day", "date"])
    keys = ["_day", "date", "category_id"]
    counts = sum_kinds(events.withWatermark("_day", f"{late_days + 1} days"), keys)
    return publish_changes(counts.select(*keys, "clicks", "orders", "pays"), keys, out_root, checkpoint, trigger)


def daily_counts_result(spark: SparkSession, out_root: str) -> DataFrame | None:
    """The published daily category counts, summed per (date, category)."""
    counts = latest_result(spark, out_root)
    return counts and sum_counters(counts, ["date", "category_id"])


def _with_level(actions: DataFrame) -> DataFrame:
    """Adds ``_level``: 2 for the first and last line of a session's day, 1 for those of its minutes, 0 for others."""

    def at_end(chars: int) -> Column:
        window = Window.partitionBy("session_id", F.substring("action_time", 1, chars)).orderBy("action_time", "line_id")
        return F.lag(F.lit(True)).over(window).isNull() | F.lead(F.lit(True)).over(window).isNull()

    marked = actions.withColumn("_end", at_end(MINUTE_PREFIX))
    ends = marked.filter("_end").withColumn("_level", F.when(at_end(DAY_PREFIX), 2).otherwise(1))
    return ends.unionByName(marked.filter("not _end").withColumn("_level", F.lit(0))).drop("_end")


def _one_per_id(actions: DataFrame) -> DataFrame:
    """One row of each ``line_id``. Unlike ``dropDuplicates``, this lets a plan shuffle rows once that it needs in several places."""
    others = [c for c in actions.columns if c != "line_id"]
    return actions.groupBy("line_id").agg(F.min(F.struct(*others)).alias("row")).select("line_id", "row.*")


def page_conversion(lines: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Funnel conversion kept exact while sessions span batches and lines arrive late.

    A new line changes only the steps from and to its neighbours in the
    session. These lie in its minute, or are the first or last line of another
    minute of that day or of another day. So a batch reads back the touched
    minutes and such first and last lines; the stored lines are partitioned by
    this level and by day. Steps between lines that are apart in truth occur
    both before and after, and cancel out. Both are counted in one pass, in
    which each session occurs with the sign -1 as it was and 1 as it is now. The
    result is the sum of all deltas, see :func:`conversion_result`.
    """
    columns = ["session_id", "action_time", "line_id", "page_id"]
    columns_ddl = "session_id string, action_time string, line_id bigint, page_id bigint"
    minute = F.substring("action_time", 1, MINUTE_PREFIX).alias("_minute")
    day = F.coalesce(F.unix_date(F.try_to_date(F.substring("action_time", 1, DAY_PREFIX), "yyyy-MM-dd")), F.lit(-1))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, path = batch.sparkSession, f"{out_root}/lines"
        placed, seen = _with_level(parse_actions(batch).select(*columns)).withColumn("_day", day), Observation()
        placed = placed.observe(seen, F.collect_set("_day").alias("days")).hint("rebalance", "_level", "_day")
        append_batch(placed, batch_id, path, "_level", "_day")
        table = spark.read.schema(f"{columns_ddl}, _level int, _day int, batch bigint").parquet(path)
        new = _one_per_id(table.filter(F.col("batch") == batch_id).select(*columns))
        earlier, touched = table.filter(F.col("batch") < batch_id), F.col("_day").isin(seen.get["days"])
        ends = earlier.filter((F.col("_level") == 2) | ((F.col("_level") == 1) & touched))
        inner = earlier.filter((F.col("_level") == 0) & touched).select(*columns, minute)
        old = ends.join(new.select("session_id").distinct(), "session_id", "left_semi").select(*columns).unionByName(
            inner.join(new.select("session_id", minute).distinct(), ["session_id", "_minute"], "left_semi").select(*columns)
        )
        signed = _one_per_id(old).withColumn("sign", F.explode(F.array(F.lit(-1), F.lit(1)))).unionByName(new.withColumn("sign", F.lit(1)))
        steps = page_successors(signed.withColumn("session_id", F.struct("session_id", "sign")), keep=["sign"])
        delta = page_pair_counts(steps, ["sign"]).groupBy("page_id", "next_page_id").agg(F.sum(F.col("sign") * F.col("n")).alias("n"))
        append_batch(delta.filter(F.col("n") != 0), batch_id, f"{out_root}/pairs")

    return each_batch(lines, handle, checkpoint, "append", trigger)


def conversion_result(spark: SparkSession, out_root: str, funnel: Sequence[int] = FUNNEL) -> DataFrame | None:
    """Current conversion rows from the deltas of :func:`page_conversion`."""
    deltas = stored(spark, f"{out_root}/pairs")
    if deltas is None:
        return None
    totals = deltas.distinct().groupBy("page_id", "next_page_id").agg(F.sum("n").alias("n")).filter(F.col("n") != 0)
    return conversion_from_pair_counts(totals, funnel)

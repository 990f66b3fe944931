"""Page funnels and in-session page steps.

Steps pair each action with the next action of its session (session order:
``action_time`` text, then ``line_id``). Steps are formed over whole sessions
before any filtering, so pages 1, 8, 2 hold no 1->2 step. Successors come from
:func:`loglens.operators.sessions.with_successor`, which never puts a whole
session into one task.

Conversion is single-hop: for each adjacent funnel pair, the steps from one
page straight to the next, over all lines on the source page (reloads and
session ends included). Both numbers come from one aggregate of (page, next
page) counts, which is at most pages x pages rows however large the log is.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.sessions import MINUTE_PREFIX, with_successor

FUNNEL = (1, 2, 3, 4, 5, 6, 7)

# Result line template: "page <from> jumps to page <to>, conversion rate: <rate>".
REPORT_PREFIX = "页面"
REPORT_MIDDLE = "跳转到页面"
REPORT_SUFFIX = "的转换率为："


def funnel_pairs(funnel: Sequence[int] = FUNNEL) -> list[tuple[int, int]]:
    """Adjacent pairs of the funnel: (1, 2), (2, 3), ..."""
    return list(zip(funnel[:-1], funnel[1:]))


def is_funnel_pair(from_col: Column, to_col: Column, funnel: Sequence[int] = FUNNEL) -> Column:
    """True when (from, to) is an adjacent funnel pair; a small OR folded into codegen."""
    tests = [(from_col == F.lit(a)) & (to_col == F.lit(b)) for a, b in funnel_pairs(funnel)]
    return reduce(lambda x, y: x | y, tests)


def page_successors(
    actions: DataFrame, tie: Sequence[str] = ("line_id",), keep: Sequence[str] = ()
) -> DataFrame:
    """Every action with ``next_page_id`` and ``has_next`` (its session successor's page)."""
    cols = list(dict.fromkeys(["session_id", "action_time", "page_id", *tie, *keep]))
    return with_successor(actions.select(*cols), "session_id", "action_time", list(tie), ["page_id"])


def page_transitions(actions: DataFrame) -> DataFrame:
    """One row per action with a successor: ``line_id, session_id, from_page, to_page``."""
    steps = page_successors(actions).filter(F.col("has_next"))
    return steps.select("line_id", "session_id", F.col("page_id").alias("from_page"), F.col("next_page_id").alias("to_page"))


def page_pair_counts(successors: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``keys..., page_id, next_page_id, n``: lines per page and successor page (NULL at session end)."""
    return successors.groupBy(*keys, "page_id", "next_page_id").agg(F.count(F.lit(1)).alias("n"))


def funnel_transition_counts(actions: DataFrame, funnel: Sequence[int] = FUNNEL) -> DataFrame:
    """Occurrences of each adjacent funnel pair among in-session steps; unseen pairs give no row."""
    steps = page_transitions(actions)
    return (
        steps.filter(is_funnel_pair(F.col("from_page"), F.col("to_page"), funnel))
        .groupBy("from_page", "to_page")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def conversion_from_successors(
    successors: DataFrame, funnel: Sequence[int] = FUNNEL, keys: Sequence[str] = ()
) -> DataFrame:
    """Conversion rates from a successor table (see :func:`page_successors`).

    Returns ``keys..., from_page, to_page, transitions, visits, rate``.
    """
    return conversion_from_pair_counts(page_pair_counts(successors, keys), funnel, keys)


def conversion_from_pair_counts(
    pairs: DataFrame, funnel: Sequence[int] = FUNNEL, keys: Sequence[str] = ()
) -> DataFrame:
    """Conversion rows from ``keys..., page_id, next_page_id, n`` counts (NULL next page at session ends).

    Visits of a page are the sum of its counts over all next pages, taken with a
    window over the small count table, so the counts are computed once.
    """
    visits = F.sum("n").over(Window.partitionBy(*keys, "page_id"))
    with_visits = pairs.select("*", visits.alias("visits"))
    transitions = with_visits.filter(is_funnel_pair(F.col("page_id"), F.col("next_page_id"), funnel))
    return transitions.select(
        *keys,
        F.col("page_id").alias("from_page"),
        F.col("next_page_id").alias("to_page"),
        F.col("n").cast("bigint").alias("transitions"),
        F.col("visits").cast("bigint").alias("visits"),
        F.try_divide(F.col("n").cast("double"), F.col("visits").cast("double")).alias("rate"),
    )


def page_conversion(actions: DataFrame, funnel: Sequence[int] = FUNNEL, tie: Sequence[str] = ("line_id",)) -> DataFrame:
    """Single-hop conversion rate of each adjacent funnel pair seen at least once."""
    return conversion_from_successors(page_successors(actions, tie), funnel)


def daily_page_conversion(actions: DataFrame, funnel: Sequence[int] = FUNNEL) -> DataFrame:
    """Conversion per event day of the line a step starts from."""
    successors = page_successors(actions, keep=["date"])
    return conversion_from_successors(successors, funnel, keys=["date"])


def city_page_conversion(actions: DataFrame, funnel: Sequence[int] = FUNNEL) -> DataFrame:
    """Conversion per city of the line a step starts from (regional funnel performance)."""
    successors = page_successors(actions, keep=["city_id"])
    return conversion_from_successors(successors, funnel, keys=["city_id"])


def funnel_source_actions(actions: DataFrame, funnel: Sequence[int] = FUNNEL) -> DataFrame:
    """Lines on any funnel page but the last: ``line_id, session_id, page_id``."""
    sources = [int(p) for p in funnel[:-1]]
    return actions.filter(F.col("page_id").isin(sources)).select("line_id", "session_id", "page_id")


def page_visits(actions: DataFrame) -> DataFrame:
    """Lines per page, reloads and repeated lines included."""
    return actions.groupBy("page_id").agg(F.count(F.lit(1)).alias("visits"))


def rate_text(transitions: Column, visits: Column, digits: int = 6) -> Column:
    """``transitions / visits`` as decimal text with ``digits`` places, rounded half up exactly.

    Integer arithmetic on the two counts avoids binary floating-point ties.
    """
    scale = 10**digits
    t = transitions.cast("decimal(38,0)")
    v = visits.cast("decimal(38,0)")
    scaled = F.floor((t * F.lit(2 * scale) + v) / (v * F.lit(2))).cast("decimal(38,0)")
    whole = F.floor(scaled / F.lit(scale)).cast("decimal(38,0)")
    frac = (scaled - whole * F.lit(scale)).cast("bigint")
    return F.concat(whole.cast("string"), F.lit("."), F.lpad(frac.cast("string"), digits, "0"))


def conversion_report_lines(conversion: DataFrame) -> DataFrame:
    """One text line per funnel pair: page, next page and the rate with six decimals."""
    line = F.concat(
        F.lit(REPORT_PREFIX),
        F.col("from_page").cast("string"),
        F.lit(REPORT_MIDDLE),
        F.col("to_page").cast("string"),
        F.lit(REPORT_SUFFIX),
        rate_text(F.col("transitions"), F.col("visits")),
    )
    return conversion.select(line.alias("value"))


def session_funnel(actions: DataFrame, pages: Sequence[int] = FUNNEL, bucket_chars: int = MINUTE_PREFIX) -> DataFrame:
    """``step, sessions, share``: sessions that visit the first ``step`` funnel pages in order, others in between allowed.

    Each session-minute is first reduced to a table "step reached before ->
    step reached after", and a session is the chain of its minutes' tables. A
    session of any length thus costs one short array per minute.
    """
    funnel = F.array(*[F.lit(p).cast("bigint") for p in pages])
    minute = F.coalesce(F.substring("action_time", 1, bucket_chars), F.lit(""))
    visit = F.when(F.array_contains(funnel, F.col("page_id")), F.struct("action_time", "line_id", "page_id"))
    minutes = actions.groupBy("session_id", minute.alias("minute")).agg(F.sort_array(F.collect_list(visit)).alias("visits"))

    def advance(step: Column, visit: Column) -> Column:
        return F.when(F.get(funnel, step) == visit["page_id"], step + 1).otherwise(step)

    after = F.transform(F.sequence(F.lit(0), F.lit(len(pages))), lambda before: F.aggregate("visits", before, advance))
    tables = F.sort_array(F.collect_list(F.when(F.size("visits") > 0, F.struct("minute", after.alias("after")))))
    reached = F.aggregate(tables, F.lit(0), lambda step, table: F.get(table["after"], step))
    sessions = minutes.groupBy("session_id").agg(reached.alias("reached"))
    counts = sessions.agg(F.count(F.lit(1)).alias("total"), *[F.count_if(F.col("reached") >= s).alias(f"s{s}") for s in range(1, len(pages) + 1)])
    steps = [F.struct(F.lit(s).alias("step"), F.col(f"s{s}").alias("sessions"), F.try_divide(f"s{s}", "total").alias("share")) for s in range(1, len(pages) + 1)]
    return counts.select(F.inline(F.array(*steps)))

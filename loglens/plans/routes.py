"""Routes that many sessions share: frequent sequences of pages, other pages between them or not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.sessions import MINUTE_PREFIX

LEAST_SHARE = 0.02
MOST_PAGES = 5
SHORT_LIST = 64


def needed_pages(pages: Column, most: int) -> Column:
    """The pages without those that no sequence of up to ``most`` pages needs.

    A sequence is looked for from the left, each page at its next place. A page
    is only reached with few steps if something that needs fewer lies since its
    last place; the map holds that lowest number for each page. The rest of a
    long list can go, also before lists are joined.
    """

    def add(state: Column, page: Column) -> Column:
        steps = F.coalesce(F.try_element_at(state["lowest"], page), F.lit(0)) + 1
        others = F.transform_values(F.map_filter(state["lowest"], lambda k, v: k != page), lambda k, v: F.least(v, steps))
        return F.struct(
            F.map_concat(others, F.create_map(page, steps)).alias("lowest"),
            F.when(steps <= most, F.concat(state["kept"], F.array(page))).otherwise(state["kept"]).alias("kept"),
        )

    start = F.expr("named_struct('lowest', cast(map() as map<bigint,int>), 'kept', cast(array() as array<bigint>))")
    return F.when(F.size(pages) > SHORT_LIST, F.aggregate(pages, start, add, lambda s: s["kept"])).otherwise(pages)


def _session_pages(actions: DataFrame, most: int) -> DataFrame:
    """Each session's pages in order, long ones shortened per minute, then per day, then as a whole."""
    minute = F.coalesce(F.substring("action_time", 1, MINUTE_PREFIX), F.lit(""))
    lists = actions.groupBy("session_id", minute.alias("part")).agg(F.sort_array(F.collect_list(F.struct("action_time", "line_id", "page_id"))).alias("lines"))
    lists = lists.select("session_id", "part", needed_pages(F.transform("lines", lambda x: x["page_id"]), most).alias("pages"))
    for chars in (10, 0):
        joined = F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("part", "pages"))), lambda x: x["pages"]))
        lists = lists.groupBy("session_id", F.substring("part", 1, chars).alias("up_to")).agg(joined.alias("pages"))
        lists = lists.select("session_id", F.col("up_to").alias("part"), needed_pages(F.col("pages"), most).alias("pages"))
    return lists.select("session_id", "pages")


def frequent_page_sequences(actions: DataFrame, least_share: float = LEAST_SHARE, most_pages: int = MOST_PAGES) -> DataFrame:
    """``pages, sessions, share`` for sequences of two pages or more that occur in enough of all sessions.

    Sequences grow by a page at a time, and only frequent ones grow, since a
    longer sequence is never more frequent. How many there are depends on the
    share and on the length of sessions, not on their number.
    """
    sessions = _session_pages(actions.select("session_id", "action_time", "line_id", "page_id"), most_pages).checkpoint()
    total = sessions.count()
    grown = sessions.select("session_id", F.expr("cast(array() as array<bigint>)").alias("pages"), F.col("pages").alias("rest"))
    found = []
    for length in range(1, most_pages + 1):
        following = grown.select("session_id", "pages", "rest", F.explode(F.array_distinct("rest")).alias("page"))
        rest = F.slice("rest", F.array_position("rest", F.col("page")).cast("int") + 1, F.size("rest"))
        longer = following.select("session_id", F.concat("pages", F.array("page")).alias("pages"), rest.alias("rest"))
        if found:
            # leaving out the first page has to give a frequent sequence as well
            longer = longer.withColumn("tail", F.slice("pages", 2, length)).join(found[-1].select(F.col("pages").alias("tail")), "tail", "left_semi").drop("tail")
        counts = longer.groupBy("pages").agg(F.count("*").alias("sessions")).filter(F.col("sessions") >= least_share * total).checkpoint()
        found.append(counts)
        grown = longer.join(counts, "pages", "left_semi")
    result = found[1]
    for counts in found[2:]:
        result = result.unionByName(counts)
    return result.select("pages", "sessions", (F.col("sessions") / total).alias("share"))

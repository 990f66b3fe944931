"""Generic operators and properties of the counting and ranking rules."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from loglens.operators import similar_sets
from loglens.operators.counting import (
    count_by,
    kind_events,
    kind_ids,
    sum_counters,
    sum_kinds,
)
from loglens.operators.ranking import ranked_lists, top_k, top_n_per_group
from loglens.plans import categories, funnel
from loglens.sources.actions import load_actions, parse_actions
from loglens.sources.dwell import load_dwell
from tests.conftest import tables_dir
from tests.helpers import line_table, rows


@pytest.fixture(scope="module")
def actions(spark, data_root):
    lines = spark.read.parquet(f"{tables_dir(data_root, 'sf0.001')}/action_lines.parquet")
    cached = parse_actions(lines).cache()
    yield cached
    cached.unpersist()


def test_independent_counts_equal_a_pass_per_kind(actions):
    passes = None
    for kind, counter in (("click", "clicks"), ("order", "orders"), ("pay", "pays")):
        counts = count_by(kind_ids(actions, kind), ["category_id"], counter)
        passes = counts if passes is None else passes.unionByName(counts, allowMissingColumns=True)
    summed = sum_counters(passes.fillna(0), ["category_id"])
    assert rows(summed) == rows(categories.category_counts(actions, exclusive=False))


def test_repartitioning_changes_nothing(actions):
    spread = actions.repartition(7, "line_id")
    assert rows(categories.hot_categories(spread)) == rows(categories.hot_categories(actions))
    assert rows(funnel.page_conversion(spread)) == rows(funnel.page_conversion(actions))


def test_rates_are_fractions(actions):
    assert all(0 < r.rate <= 1 for r in funnel.page_conversion(actions).collect())


def test_exclusive_events_count_one_kind_per_line(actions):
    per_line = kind_events(actions, exclusive=True, keep=["line_id"]).groupBy("line_id").agg(
        F.countDistinct("kind").alias("kinds")
    )
    assert per_line.filter("kinds > 1").count() == 0
    assert rows(sum_kinds(kind_events(actions), ["category_id"])) == rows(categories.category_counts(actions))


def test_top_k_and_lists(spark):
    df = spark.createDataFrame([("g", "a", 3), ("g", "b", 3), ("g", "c", 1), ("h", "a", 5)], "g string, i string, s bigint")
    ranked = top_n_per_group(df, ["g"], [F.desc("s"), F.asc("i")], 2)
    assert rows(ranked) == [("g", "a", 3, 1), ("g", "b", 3, 2), ("h", "a", 5, 1)]
    lists = {r.g: [x.i for x in r.top] for r in ranked_lists(ranked, ["g"], ["i", "s"]).collect()}
    assert lists == {"g": ["a", "b"], "h": ["a"]}


def test_top_k_ranks_globally(spark):
    df = spark.createDataFrame([("a", 1), ("b", 3), ("c", 3), ("d", 2)], "i string, s bigint")
    got = [(r.i, r.rank) for r in top_k(df, [F.desc("s"), F.asc("i")], 3).orderBy("rank").collect()]
    assert got == [("b", 1), ("c", 2), ("d", 3)]


def test_read_modes(spark):
    # Made-up lines: one valid, one truncated.
    lines = line_table(spark, ["2024-01-01_1_s1_1_2024-01-01 10:00:00_null_7_70_null_null_null_null_3", "x_y"])
    assert load_actions(lines).count() == 1
    assert [r.valid for r in load_actions(lines, "PERMISSIVE").orderBy("line_id").collect()] == [True, False]
    with pytest.raises(Exception, match="line_id=2"):
        load_actions(lines, "FAILFAST").collect()
    dwell_lines = line_table(spark, ["ann,female,3", "bob,male"])
    assert load_dwell(dwell_lines).count() == 1
    assert [r.minutes for r in load_dwell(dwell_lines, "PERMISSIVE").orderBy("line_id").collect()] == [3, None]
    with pytest.raises(Exception, match="line_id=2"):
        load_dwell(dwell_lines, "FAILFAST").collect()
    with pytest.raises(ValueError):
        load_actions(lines, "LENIENT")


def test_path_segments_concatenate_to_session_paths(actions):
    from loglens.plans import sessions

    whole = {r.session_id: r.pages for r in sessions.session_paths(actions).collect()}
    pieces: dict[str, list] = {}
    for r in sorted(sessions.session_path_segments(actions).collect(), key=lambda r: (r.session_id, r.segment)):
        pieces.setdefault(r.session_id, []).extend(r.pages)
    assert pieces == whole


def test_similar_sets_finds_every_pair(spark, monkeypatch):
    """Small blocks and strips, so that sets meet within blocks and across them."""
    monkeypatch.setattr(similar_sets, "BLOCK_SETS", 40)
    monkeypatch.setattr(similar_sets, "STRIP", 7)
    chance = random.Random(5)
    sets = {i: frozenset(chance.sample("abcdefghijkl", chance.randint(1, 12))) for i in range(300)}
    sets = {i: s for i, s in sets.items() if s not in [sets[k] for k in range(i)]}
    found = similar_sets.similar_sets(spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "set long, items array<string>"), 0.6).collect()
    expected = {(i, k): len(a & b) / len(a | b) for i, a in sets.items() for k, b in sets.items() if i < k and 5 * len(a & b) >= 3 * len(a | b)}
    assert len(found) == len(expected) > 1000
    assert {(min(r.set_a, r.set_b), max(r.set_a, r.set_b)): r.similarity for r in found} == expected

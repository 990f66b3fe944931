"""The two-level session successor against a brute-force sort."""

from __future__ import annotations

import random

from loglens.operators.sessions import ordered_list, with_successor


def _rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    out = []
    line = 0
    for session, size in (("hot", 400), ("a", 5), ("b", 1), ("c", 30)):
        for _ in range(size):
            line += 1
            minute = rng.randint(0, 40)
            second = rng.choice([0, 0, 1, 30, 59])
            out.append((session, f"2025-03-01 10:{minute:02d}:{second:02d}", line, rng.randint(1, 9)))
    out.append(("d", None, line + 1, 3))
    out.append(("d", "2025-03-01 10:00:00", line + 2, 4))
    out.append((None, "2025-03-01 10:00:05", line + 3, 5))
    out.append((None, "2025-03-01 10:07:00", line + 4, 6))
    out.append((None, "2025-03-01 10:00:01", line + 5, 7))
    rng.shuffle(out)
    return out


def _expected(rows: list[tuple]) -> dict[int, int | None]:
    by_session: dict[str, list[tuple]] = {}
    for r in rows:
        by_session.setdefault(r[0], []).append(r)
    nxt = {}
    for items in by_session.values():
        items.sort(key=lambda r: (r[1] is not None, r[1] or "", r[2]))
        for cur, after in zip(items, items[1:] + [None]):
            nxt[cur[2]] = after[3] if after else None
    return nxt


def test_successor_matches_sorted_sessions(spark):
    data = _rows(7)
    df = spark.createDataFrame(data, "session_id string, action_time string, line_id bigint, page_id bigint")
    got = with_successor(df, "session_id", "action_time", ["line_id"], ["page_id"]).collect()
    assert {r.line_id: r.next_page_id for r in got} == _expected(data)
    assert {r.line_id: r.has_next for r in got} == {k: v is not None for k, v in _expected(data).items()}
    assert len(got) == len(data)


def test_successor_with_coarse_and_fine_buckets(spark):
    data = _rows(11)
    df = spark.createDataFrame(data, "session_id string, action_time string, line_id bigint, page_id bigint")
    for chars in (1, 13, 19):
        got = with_successor(df, "session_id", "action_time", ["line_id"], ["page_id"], bucket_chars=chars).collect()
        assert {r.line_id: r.next_page_id for r in got} == _expected(data)


def test_ordered_list(spark):
    data = [("s", "t2", 1, 20), ("s", "t1", 3, 10), ("s", "t2", 2, 30), ("u", "t0", 4, 1)]
    df = spark.createDataFrame(data, "session_id string, action_time string, line_id bigint, page_id bigint")
    got = {r.session_id: r.pages for r in ordered_list(df, "session_id", "action_time", ["line_id"], "page_id", "pages").collect()}
    assert got == {"s": [10, 20, 30], "u": [1]}

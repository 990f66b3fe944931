"""Text files landed in a line table, and the daily report restated as files arrive. All lines are made up."""

from __future__ import annotations

from loglens.plans import incremental
from loglens.session import new_state_dir
from loglens.sources.landing import land_new_files, landed_lines
from loglens.streaming.jobs import line_stream
from tests.helpers import LINE_SCHEMA, rows


def landed(spark, root):
    found = {}
    for r in landed_lines(spark, root).orderBy("file_name", "line_number").collect():
        found.setdefault(r.file_name, []).append((r.line_number, r.line_id, r.value))
    return found


def test_files_are_landed_once_in_order(spark, tmp_path):
    """Small blocks make several tasks read one file."""
    root, folder = new_state_dir(spark, "test-landing"), tmp_path / "logs"
    (folder / "dt=1").mkdir(parents=True)
    long = [f"line {i} é" for i in range(3000)]
    (folder / "dt=1" / "a b+c%.log").write_bytes("\n".join(long).encode())
    (folder / "dt=1" / "odd.log").write_bytes(b"x\r\n\n y\rz \r\r\n\n")
    (folder / "dt=1" / "empty.log").write_bytes(b"")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        land_new_files(spark, str(folder), root)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    first = landed(spark, root)
    assert [(n, v) for n, _, v in first["dt=1/a b+c%.log"]] == list(enumerate(long))
    assert [(n, v) for n, _, v in first["dt=1/odd.log"]] == [(0, "x"), (1, ""), (2, " y\rz \r"), (3, "")]
    ids = [i for lines in first.values() for _, i, _ in lines]
    assert len(set(ids)) == 3004 and all([i for _, i, _ in lines] == sorted(i for _, i, _ in lines) for lines in first.values())

    land_new_files(spark, str(folder), root)
    assert landed(spark, root) == first
    (folder / "dt=0").mkdir()
    (folder / "dt=0" / "late.log").write_bytes(b"new\n")
    land_new_files(spark, str(folder), root)
    second = landed(spark, root)
    assert second.pop("dt=0/late.log")[0][1] > max(ids) and second == first


def test_ids_go_on_from_the_last_run_with_lines(spark, tmp_path, monkeypatch):
    """The third run brings only an empty file. The last id is sought in the run before; older lines are not read if it has any."""
    root, folder, plans, frame = new_state_dir(spark, "test-landing"), tmp_path / "logs", [], type(spark.range(1))
    folder.mkdir()
    first = frame.first

    def watched(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return first(df)

    monkeypatch.setattr(frame, "first", watched)
    for name, text in (("d", "one\ntwo\n"), ("c", "same\nsame\n"), ("b", ""), ("a", "\nlast")):
        plans.clear()
        (folder / name).write_text(text)
        land_new_files(spark, str(folder), root)
        if name == "c":
            assert len(plans) == 1 and "EqualTo(batch,0)" in plans[0]
    assert landed(spark, root) == {"d": [(0, 0, "one"), (1, 1, "two")], "c": [(0, 2, "same"), (1, 3, "same")], "a": [(0, 4, ""), (1, 5, "last")]}


def visit(day: int, user: int, session: str, order: str = "null", pay: str = "null") -> str:
    return f"2024-01-0{day}_{user}_{session}_1_2024-01-0{day} 10:00:00_null_7_70_{order}_{order}_{pay}_{pay}_3"


def test_shop_report_restates_changed_dates(spark, tmp_path):
    """A late line makes user 2 no longer new on day 3, a date without new lines."""
    root = new_state_dir(spark, "test-report")
    files = {"a": [visit(2, 1, "s1"), visit(2, 1, "s1", "5", "5"), "broken"], "b": [visit(3, 2, "s2"), visit(3, 1, "s3", "5")], "c": [visit(1, 2, "s4", pay="5,6")]}
    table = [(i, name, line) for name, lines in files.items() for i, line in enumerate(lines, ord(name) * 10)]

    def arrive(names: str):
        for name in names:
            spark.createDataFrame([r for r in table if r[1] == name], LINE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "landing" / name))
        incremental.restate_shop_report(line_stream(spark, str(tmp_path / "landing")), root)

    arrive("a")
    arrive("b")
    second, third = ("2024-01-02", 1, 1, 1, 0, 2, 1, 1, 1), ("2024-01-03", 2, 1, 2, 0, 2, 1, 0, 0)
    assert rows(incremental.daily_shop_report(spark, root)) == [second, third]
    arrive("c")
    arrive("")
    assert rows(incremental.daily_shop_report(spark, root)) == [("2024-01-01", 1, 1, 1, 0, 1, 0, 1, 1), second, ("2024-01-03", 2, 0, 2, 0, 2, 1, 0, 0)]

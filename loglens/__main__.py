"""Command line: ``python -m loglens <job> --input PATH --output DIR``.

Jobs:

* ``page_conversion`` - reads an action log (a Parquet line table, or text
  files with ``--text``), computes the funnel conversion and writes one report
  line per funnel pair as text files into ``--output``.
* ``load_action_log`` - writes the typed table to ``--output``/actions and the
  invalid lines to ``--output``/quarantine.
* ``validate_action_log`` - writes the typed table to ``--output`` only if every
  line is valid; otherwise fails naming an invalid line and leaves nothing.
* ``load_dwell_log`` / ``load_ad_log`` - typed rows to ``--output``/rows, invalid
  lines to ``--output``/quarantine.
* ``load_reports`` - parsed report objects to ``--output``/reports, lines that
  are not JSON objects (with their status) to ``--output``/unparsed.
"""

from __future__ import annotations

import argparse

from loglens.plans.funnel import conversion_report_lines, page_conversion
from loglens.plans.reports import load_reports, unparsed_reports
from loglens.sources.ads import parse_ads, quarantine_ads
from loglens.sources.dwell import parse_dwell, quarantine_dwell
from loglens.session import build_session
from loglens.sources.actions import parse_actions, parse_actions_strict, quarantine_actions
from loglens.sources.lines import read_lines, scan_text
from loglens.sources.sinks import write_all_or_nothing, write_result_lines, write_with_quarantine


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="loglens")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="action log: Parquet line table, or text files with --text")
    parser.add_argument("--output", required=True, help="output folder (must not exist)")
    parser.add_argument("--text", action="store_true", help="read the input as plain text files")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    lines = scan_text(spark, args.input) if args.text else read_lines(spark, args.input)
    JOBS[args.job](lines, args.output)


def _page_conversion(lines, out: str) -> None:
    write_result_lines(conversion_report_lines(page_conversion(parse_actions(lines))), out)


def _load_actions(lines, out: str) -> None:
    write_with_quarantine(parse_actions(lines), quarantine_actions(lines), f"{out}/actions", f"{out}/quarantine")


def _validate_actions(lines, out: str) -> None:
    write_all_or_nothing(parse_actions_strict(lines), out)


def _load_dwell(lines, out: str) -> None:
    write_with_quarantine(parse_dwell(lines), quarantine_dwell(lines), f"{out}/rows", f"{out}/quarantine")


def _load_ads(lines, out: str) -> None:
    write_with_quarantine(parse_ads(lines), quarantine_ads(lines), f"{out}/rows", f"{out}/quarantine")


def _load_reports(lines, out: str) -> None:
    write_with_quarantine(load_reports(lines), unparsed_reports(lines), f"{out}/reports", f"{out}/unparsed")


JOBS = {
    "page_conversion": _page_conversion,
    "load_action_log": _load_actions,
    "validate_action_log": _validate_actions,
    "load_dwell_log": _load_dwell,
    "load_ad_log": _load_ads,
    "load_reports": _load_reports,
}


if __name__ == "__main__":
    main()

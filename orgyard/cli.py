"""Command line: run one job over a folder of tables and write its result.

    python -m orgyard.cli JOB --tables DIR --out DIR [--master URL] [--strict]

Results are written as tab-separated text to a new folder (the run fails if
it exists); report jobs (a single ``line`` column) are written as plain text
lines.  ``related_threads_staged`` stores its three stages under ``--out``;
``<job>_from_landed`` runs a job from landed files and also writes the
quarantine and reject counts.  ``workforce_reports`` writes all workforce reports in
their text layouts, each to its own folder under ``--out``, and
``workforce_reports_from_landed`` does so from landed files.  ``landed_ingest`` writes the typed tables, quarantine and reject counts (from
the ``landed_lines`` table, or from raw files with ``--landed-text``), and
with ``--strict`` fails on any rejected line before writing.
"""

from __future__ import annotations

import argparse

from orgyard.plans import hierarchy, landed, recommendations, reports, threads, workforce
from orgyard.session import build_session
from orgyard.sources.sinks import write_lines, write_tsv
from orgyard.sources.tables import read_landed_lines, read_posts
from orgyard.sources.text_files import read_text_lines
from orgyard.streaming import jobs as streaming

# Written in order, without the position column.
RANKINGS = ("income_ranking", "income_ranking_by_name", "top_salaries", "related_threads")

MODULES = (workforce, hierarchy, threads, recommendations, landed, streaming)


def find_job(name: str):
    """The ``<name>_job(spark, folder)`` function of any jobs module."""
    for module in MODULES:
        fn = getattr(module, f"{name}_job", None)
        if fn is not None:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="orgyard")
    parser.add_argument("job")
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--out", required=True, help="new output folder")
    parser.add_argument("--master", default=None)
    parser.add_argument("--strict", action="store_true")
    parser.add_argument("--seed", default=threads.DEFAULT_SEED)
    parser.add_argument("--landed-text", default=None,
                        help="folder of raw landed text files for landed_ingest")
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else build_session()
    if args.job == "related_threads_staged":
        threads.related_threads_staged(spark, read_posts(spark, args.tables), args.out, args.seed)
        return
    if args.job == "landed_ingest":
        lines = (read_text_lines(spark, args.landed_text) if args.landed_text
                 else read_landed_lines(spark, args.tables))
        landed.run_landed_ingest(lines, args.out, strict=args.strict)
        return
    if args.job == "workforce_reports":
        reports.write_reports_of_tables(spark, args.tables, args.out)
        return
    if args.job.endswith("_from_landed"):
        lines = (read_text_lines(spark, args.landed_text) if args.landed_text
                 else read_landed_lines(spark, args.tables))
        if args.job == "workforce_reports_from_landed":
            reports.run_reports_from_landed(lines, args.out, strict=args.strict)
            return
        landed.run_from_landed(lines, args.out, args.job.removesuffix("_from_landed"),
                               seed=args.seed, strict=args.strict)
        return
    result = find_job(args.job)(spark, args.tables)
    if "pos" in result.columns:
        result = result.orderBy("pos")
        if args.job in RANKINGS:
            result = result.drop("pos")
    if "line" in result.columns:
        write_lines(result.select("line"), args.out)
    else:
        write_tsv(result, args.out)


if __name__ == "__main__":
    main()

"""Run a corpus report on a directory of tables, and show or write its result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from haulcast.llm import jobs
from haulcast.session import build_session

REPORTS = (
    jobs.url_verdicts,
    jobs.line_quality,
    jobs.toxicity_scores,
    jobs.language_scores,
    jobs.near_duplicate_groups,
    jobs.repeated_passages,
    jobs.benchmark_leaks,
    jobs.secret_spans,
    jobs.word_piece_counts,
    jobs.bpe_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a report, reusing the active Spark session if there is one."""
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(prog="python -m haulcast.llm", description=__doc__)
    parser.add_argument("report", choices=reports)
    parser.add_argument("data_dir")
    parser.add_argument("--output", help="a new folder for the result, as Parquet")
    parser.add_argument("--conf", action="append", default=[], metavar="SETTING=VALUE")
    args = parser.parse_args(argv)
    options = dict(pair.split("=", 1) for pair in args.conf)
    spark = SparkSession.getActiveSession() or build_session(options=options)
    result_df = reports[args.report](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()

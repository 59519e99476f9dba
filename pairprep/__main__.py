"""Run the feature job from the command line (``spark-submit -m pairprep`` style).

    python -m pairprep --input-csv 'landing/*/*/*.csv*' \\
        --dictionary abbreviations.txt \\
        --results-table features.results --errors-table features.errors

Both tables must exist; their rows are replaced. Counters are printed as
JSON. Staged files go under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from pairprep.operators.partitioning import rebalance_lines
from pairprep.plans.feature_job import run_feature_job
from pairprep.sources.dictionary import load_abbreviations
from pairprep.sources.dictionary_file import read_dictionary_file
from pairprep.sources.lines import scan_lines


def main(argv: list[str] | None = None) -> dict[str, int]:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input-csv", required=True, help="file or glob of ';'-delimited text files")
    parser.add_argument("--dictionary", required=True, help="key=value abbreviation file")
    parser.add_argument("--results-table", required=True)
    parser.add_argument("--errors-table", required=True)
    parser.add_argument(
        "--rebalance",
        type=int,
        default=None,
        help="spread lines round-robin over N tasks after the scan (default: as many as read them, but one for every core at least)",
    )
    parser.add_argument("--no-rebalance", action="store_true", help="score lines in the tasks that read them")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("pairprep-feature-job").getOrCreate()
    lines = scan_lines(spark, args.input_csv, with_file_id=False)
    dictionary = load_abbreviations(read_dictionary_file(spark, args.dictionary))
    # A gzip file is read by a single task, so by default lines are spread
    # before the Python scoring, as one large file would otherwise dominate.
    if not args.no_rebalance:
        lines = rebalance_lines(lines, args.rebalance)
    counters = run_feature_job(spark, lines, dictionary, args.results_table, args.errors_table)
    print(json.dumps(counters))
    return counters


if __name__ == "__main__":
    main()

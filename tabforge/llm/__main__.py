"""CLI for the corpus operators: run a report on a data directory and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from tabforge.llm import queries
from tabforge.session import build_session
from tabforge.sources.outputs import JobFolder

REPORTS = {
    "licenses": queries.license_report,
    "contamination": queries.contamination_report,
    "repetition": queries.repetition_report,
    "quality": queries.quality_scores,
    "urls": queries.url_verdicts,
    "near-duplicates": queries.near_duplicate_report,
    "secrets": queries.secret_report,
    "archives": queries.archive_round_trip,
    "token-counts": queries.token_count_report,
    "token-ids": queries.token_round_trip,
    "clusters": queries.embedding_clusters,
    "periodic-runs": queries.periodic_run_report,
    "overlap-groups": queries.shingle_overlap_groups,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Write a report to ``<output-dir>/<report>``, overwriting any existing output, and show its first rows."""
    parser = argparse.ArgumentParser(
        prog="tabforge.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(dest="report", required=True, metavar="report")
    for name, query in REPORTS.items():
        subparser = subparsers.add_parser(name, help=query.__doc__.splitlines()[0])
        subparser.add_argument("--data-dir", required=True)
        subparser.add_argument("--output-dir", required=True)
    subparsers.choices["secrets"].add_argument(
        "--ledger-dir", help="remember here what has been scanned"
    )
    subparsers.choices["archives"].add_argument(
        "--archive-dir", help="keep the archives in this new folder"
    )
    options = vars(parser.parse_args(argv))
    name = options.pop("report")
    job_folder = JobFolder(build_session("corpus"), options.pop("output_dir"))
    job_folder.write_table(name, REPORTS[name](job_folder.spark, **options)).show()


if __name__ == "__main__":
    main()

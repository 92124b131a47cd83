"""Ingestion of raw loan CSV files into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tabforge.operators.frames import union_all
from tabforge.plans.common import KEY
from tabforge.plans.loans.tables import LABEL, LOAN_LINES, LOANS
from tabforge.runtime import run_concurrently, materialize
from tabforge.sources.delimited import infer_line_types, parse_lines
from tabforge.sources.files import exists
from tabforge.sources.intake import CsvIngestor
from tabforge.sources.lines import read_lines
from tabforge.sources.outputs import JobFolder


def read_loan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of new applications: those of the file or folder ``loan_lines.csv``, else the table ``loan_lines``."""
    csv_path = f"{data_dir}/{LOAN_LINES.name}.csv"
    return (
        read_lines(spark, csv_path)
        if exists(spark, csv_path)
        else LOAN_LINES.read(spark, data_dir)
    )


def ingest_loan_folder(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a directory of loan CSV files, recording row lineage in ``source_file`` and ``line_no``.

    Lines are parsed independently, so a malformed line cannot affect others. Overwrites ``loans`` with valid
    rows and ``quarantine`` with the rejected lines and their rejection reasons. Returns both as written.
    """
    folder = JobFolder.open(spark, output_dir, "loan-folder")
    parsed = parse_lines(
        read_lines(spark, csv_dir), LOANS.schema, KEY
    ).withColumnRenamed("file_name", "source_file")
    lineage = ["source_file", "line_no"]
    is_valid = col("status") == "ok"
    parsed = materialize(
        parsed.withColumn("bad_line", when(~is_valid, col("raw_line"))).drop("raw_line")
    )
    rejected = parsed.filter(~is_valid).selectExpr(
        *lineage, "bad_line", "status AS reason"
    )
    loans, quarantine = run_concurrently(
        spark,
        lambda: folder.write_table(
            "loans", parsed.filter(is_valid).select(*lineage, *LOANS.types)
        ),
        lambda: folder.write_table("quarantine", rejected),
    )
    return union_all([loans, quarantine]).selectExpr(
        *lineage, "nvl(reason, 'ok') AS status", "bad_line", *LOANS.types
    )


def ingest_loan_deliveries(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    max_bad_share: float | None = None,
) -> DataFrame:
    """Ingest loan files from multiple providers into ``loans`` and ``quarantine``, using each file's header.

    Columns may be in any order, extra columns are allowed and the label is optional. ``reports/files`` has status
    counts per file. If the fraction of invalid lines exceeds ``max_bad_share``, fails and leaves ``loans`` unchanged.
    """
    folder = JobFolder.open(spark, output_dir, "loan-deliveries")
    return CsvIngestor(LOANS, KEY, optional=[LABEL]).load(
        csv_dir, folder, max_bad_share
    )


def loan_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each line against the declared schema, so that a malformed line cannot fail the load.

    Writes valid rows to ``loans`` and rejected lines, with file name and reason, to
    ``quarantine``. The job is idempotent. Returns the parse result for each line.
    """
    folder = JobFolder.open(spark, output_dir, "loan-ingest")
    parsed = parse_and_quarantine(folder, data_dir)
    folder.write_table(
        "loans", parsed.filter(col("status") == "ok").select(*LOANS.types)
    )
    return parsed.select("line_id", "status", *LOANS.types)


def parse_and_quarantine(folder: JobFolder, data_dir: str) -> DataFrame:
    """Return all parsed data lines with their ``status``, writing those that are not 'ok' to ``quarantine``."""
    parsed = materialize(
        parse_lines(read_loan_lines(folder.spark, data_dir), LOANS.schema, KEY)
    )
    rejected = parsed.filter(col("status") != "ok").select(
        *LOAN_LINES.types, col("status").alias("reason")
    )
    folder.write_table("quarantine", rejected)
    return parsed


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type from all lines and return it with the supporting value counts."""
    return infer_line_types(read_loan_lines(spark, data_dir))

"""Ingestion of CSV files from many sources that share column names but differ in layout.

Each file's header becomes one row of a layout table, which maps the declared columns to their positions
in that file. Records are joined to this table, so any number of layouts is handled in a single scan
without collecting headers to the driver. Invalid records are quarantined with a rejection reason.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    count,
    count_if,
    explode,
    expr,
    forall,
    get,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tabforge.functions.columns import col
from tabforge.functions.parsing import (
    MISSING_TOKENS,
    parse_exported_cell,
    is_missing,
    split_record,
    unquote,
)
from tabforge.operators.frames import union_all
from tabforge.operators.joins import lookup_join
from tabforge.runtime import run_concurrently, materialize
from tabforge.sources.lines import read_lines
from tabforge.sources.outputs import JobFolder
from tabforge.sources.records import read_records
from tabforge.sources.tables import Table

STATUSES = ("bad_header", "bad_encoding", "bad_shape", "bad_number", "no_id", "ok")

_LINEAGE_COLUMNS = ["source_file", "line_no"]


class TooManyBadRecordsError(ValueError):
    """Raised when the fraction of quarantined records is too high to overwrite the table with the rest."""


@dataclass(frozen=True)
class CsvIngestor:
    """Reads the columns of ``table`` by name, allowing for differences in header order and spelling.

    Extra columns are ignored, and missing ``optional`` columns are null. A quote inside an unquoted field
    is treated as a literal, and quoted empty strings are preserved. Empty lines are skipped, and duplicate
    records and keys are kept. Multiline records require the table's ``line_breaks`` option; in that mode,
    a file ending in an unclosed quote raises ``ValueError`` because its record boundaries are unreliable.
    """

    table: Table
    key: str
    optional: Sequence[str] = ()
    missing_tokens: Sequence[str] = MISSING_TOKENS

    def parse(self, spark: SparkSession, path: str) -> DataFrame:
        """Parse records under ``path`` into ``source_file``, starting ``line_no``, ``status``, ``bad_line`` and data columns.

        The status is the first match among 'bad_header' (a missing or duplicate column in the file's
        header), 'bad_encoding' (invalid UTF-8), 'bad_shape' (a misplaced quote, or a field count that
        differs from the header), 'bad_number', 'no_id' and 'ok'. Only 'ok' records populate the data
        columns. The others keep their raw text in ``bad_line``, with invalid UTF-8 replaced by U+FFFD.
        A bad header is also returned as a row, since it may be the first record of a headerless file.
        """
        records_df = self._records(spark, path)
        layouts_df = self._layouts(records_df.filter("is_header"))
        joined_df = lookup_join(records_df, layouts_df, ["file_name"]).filter(
            "NOT is_header OR width IS NULL"
        )
        # Explode a single-element array so the optimizer does not repeat the split for every cell.
        fields_df = joined_df.withColumn(
            "fields", explode(array(_fields(keep_quotes=True)))
        )
        ordered_fields = transform(
            "positions", lambda position: get("fields", position)
        )
        unquoted_fields = transform(
            ordered_fields, lambda field: when(field != "", unquote(field))
        )
        cells_df = fields_df.withColumn("cells", explode(array(unquoted_fields)))
        validated_df = cells_df.withColumn("row", self._row()).withColumn(
            "status", self._status()
        )
        is_valid = F.col("status") == "ok"
        return validated_df.select(
            F.col("file_name").alias("source_file"),
            "line_no",
            "status",
            when(~is_valid, make_valid_utf8("raw_line")).alias("bad_line"),
            *(
                when(is_valid, F.col("row")[name]).alias(name)
                for name in self.table.types
            ),
        )

    def load(
        self, path: str, job_folder: JobFolder, max_bad_share: float | None = None
    ) -> DataFrame:
        """Replace the folder's table, ``quarantine`` and ``reports/files``, and return the first two as stored.

        If more than ``max_bad_share`` of all records are quarantined, the table stays as it was and
        :class:`TooManyBadRecords` is raised. The other two are written all the same, and tell why.
        """
        if max_bad_share is not None and not 0 <= max_bad_share <= 1:
            raise ValueError(
                f"max_bad_share must lie between 0 and 1, got {max_bad_share}"
            )
        parsed_df = materialize(self.parse(job_folder.spark, path))
        columns = list(map(col, self.table.types))
        rejected_df = parsed_df.filter("status != 'ok'").selectExpr(
            *_LINEAGE_COLUMNS, "bad_line", "status AS reason"
        )
        quarantine_df, file_stats_df = run_concurrently(
            job_folder.spark,
            lambda: job_folder.write_table("quarantine", rejected_df),
            lambda: job_folder.write_table(
                "reports/files", count_statuses_by_file(parsed_df)
            ),
        )
        if max_bad_share is not None:
            total_count, valid_count = file_stats_df.agg(
                F.sum("records"), F.sum("ok")
            ).first()
            if (
                total_count
                and (total_count - valid_count) / total_count > max_bad_share
            ):
                raise TooManyBadRecordsError(
                    f"{total_count - valid_count} of {total_count} records are in {job_folder.path('quarantine')}"
                )
        valid_df = job_folder.write_table(
            self.table.name,
            parsed_df.filter("status = 'ok'").select(*_LINEAGE_COLUMNS, *columns),
        )
        status = expr("nvl(reason, 'ok') AS status")
        return union_all([valid_df, quarantine_df]).select(
            *_LINEAGE_COLUMNS, status, "bad_line", *columns
        )

    def _records(self, spark: SparkSession, path: str) -> DataFrame:
        if self.table.line_breaks:
            return read_records(spark, path)
        return (
            read_lines(spark, path)
            .withColumn("is_header", F.col("line_no") == 1)
            .filter("raw_line != ''")
        )

    def _layouts(self, headers_df: DataFrame) -> DataFrame:
        """Return each valid header's field count (``width``) and declared column ``positions`` (-1 if absent)."""
        header_names_df = headers_df.select(
            "file_name", transform(_fields(), self.table.column_in).alias("names")
        )
        declared_names = lit(list(self.table.types))

        def is_valid_column(name: Column) -> Column:
            match_count = size(
                F.filter("names", lambda header_name: header_name == name)
            )
            return (match_count == 1) | (match_count == 0) & name.isin(*self.optional)

        positions = transform(
            declared_names, lambda name: array_position("names", name).cast("int") - 1
        )
        valid_headers_df = header_names_df.filter(
            forall(declared_names, is_valid_column)
        )
        return valid_headers_df.select(
            "file_name", size("names").alias("width"), positions.alias("positions")
        )

    def _row(self) -> Column:
        fields = enumerate(StructType.fromDDL(self.table.schema))
        values = (
            parse_exported_cell(get("cells", i), f.dataType, self.missing_tokens).alias(
                f.name
            )
            for i, f in fields
        )
        return struct(*values)

    def _status(self) -> Column:
        parse_error_flags = (
            F.col("row")[name].isNull()
            & ~is_missing(get("cells", i), self.missing_tokens)
            for i, name in enumerate(self.table.types)
        )
        return (
            when(F.col("width").isNull(), "bad_header")
            .when(~is_valid_utf8("raw_line"), "bad_encoding")
            .when(
                F.col("fields").isNull() | (size("fields") != F.col("width")),
                "bad_shape",
            )
            .when(reduce(or_, parse_error_flags), "bad_number")
            .when(F.col("row")[self.key].isNull(), "no_id")
            .otherwise("ok")
        )


def count_statuses_by_file(parsed_df: DataFrame) -> DataFrame:
    """Return the record count, per-status counts and first bad line number for each file that has records."""
    return parsed_df.groupBy("source_file").agg(
        count("*").alias("records"),
        *(count_if(F.col("status") == status).alias(status) for status in STATUSES),
        F.min(when(F.col("status") != "ok", F.col("line_no"))).alias("first_bad_line"),
    )


def _fields(keep_quotes: bool = False) -> Column:
    return split_record(
        make_valid_utf8("raw_line"), bare_quotes=True, keep_quotes=keep_quotes
    )

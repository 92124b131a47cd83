"""Named input tables, read from a data directory as Parquet or CSV."""

import re
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    regexp_replace,
    substr,
    when,
)

from tabforge.functions.columns import quoted
from tabforge.sources.delimited import read_csv
from tabforge.sources.files import exists
from tabforge.sources.series import read_partitioned_series


@dataclass(frozen=True)
class Table:
    """An input table definition: its name in the data directory and the SQL type of each column.

    ``spellings`` maps raw header prefixes, normalized to lowercase with underscores, to column name
    prefixes. ``is_series`` allows the table to be partitioned by entity. ``line_breaks`` must be set
    if the table's CSV records can span multiple lines.
    """

    name: str
    types: dict[str, str]
    spellings: dict[str, str] = field(default_factory=dict)
    is_series: bool = False
    line_breaks: bool = False

    @property
    def schema(self) -> str:
        """The declared schema as a DDL string."""
        return ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype in self.types.items()
        )

    def columns_of(self, dtype: str, *, except_for: tuple[str, ...] = ()) -> list[str]:
        """Return the names of the columns of type ``dtype``, in schema order."""
        return [
            name
            for name, t in self.types.items()
            if t == dtype and name not in except_for
        ]

    def without(self, column: str, name: str) -> "Table":
        """Return a copy named ``name`` without ``column``, e.g. for scoring data that has no label."""
        return replace(
            self,
            name=name,
            types={key: dtype for key, dtype in self.types.items() if key != column},
        )

    def column_for(self, header: str) -> str:
        """The column that a CSV header such as 'Work/Study Hours' stands for."""
        name = re.sub(r"\W+", "_", header.lower()).strip("_")
        for source_prefix, target_prefix in self.spellings.items():
            if name.startswith(source_prefix):
                return target_prefix + name.removeprefix(source_prefix)
        return name

    def column_in(self, header: Column) -> Column:
        """Build the Column expression equivalent of :meth:`column_for`, for headers stored as row values."""
        name = btrim(regexp_replace(lower(header), r"[^\p{L}\p{N}_]+", "_"), lit("_"))
        replacements = (
            when(
                name.startswith(source_prefix),
                concat(lit(target_prefix), substr(name, lit(len(source_prefix) + 1))),
            )
            for source_prefix, target_prefix in self.spellings.items()
        )
        return coalesce(*replacements, name)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table, trying ``<name>.parquet``, the Parquet directory ``<name>``, then ``<name>.csv``."""
        base_path = f"{data_dir}/{self.name}"
        for path in (f"{base_path}.parquet", base_path):
            if exists(spark, path):
                return (
                    read_partitioned_series(spark, path, self.schema)
                    if self.is_series
                    else spark.read.parquet(path)
                )
        if exists(spark, f"{base_path}.csv"):
            return read_csv(
                spark,
                f"{base_path}.csv",
                self.schema,
                self.column_for,
                self.line_breaks,
            )
        raise FileNotFoundError(
            f"{data_dir} has no table {self.name} as Parquet or CSV"
        )

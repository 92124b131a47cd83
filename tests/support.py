"""Helpers for comparing Spark results with DuckDB and pandas."""

import io
import os
import tempfile
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tabforge.sources.outputs import JobFolder


def get_data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor, such as 'sf0.01'."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def read_pandas(data_dir: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir, f"{table}.parquet"))


def to_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, sorted by the given columns."""
    return df.toArrow().to_pandas().sort_values(list(sort_cols)).reset_index(drop=True)


def plan_of(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with each Parquet table in `data_dir` registered as a view."""
    with tempfile.TemporaryDirectory() as spill_dir, duckdb.connect() as connection:
        connection.execute(
            f"SET memory_limit = '4GB'; SET temp_directory = '{spill_dir}'"
        )
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def _sort_rows(table: pa.Table) -> pd.DataFrame:
    """Sort rows by non-float columns first so that floating-point error cannot reorder them."""
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    pdf = pd.DataFrame(
        {
            name: (
                column.to_numpy()
                if name in float_cols
                else [repr(value) for value in column.to_pylist()]
            )
            for name, column in zip(table.column_names, table.columns)
        }
    )
    sort_cols = [name for name in pdf.columns if name not in float_cols] + float_cols
    return pdf.loc[pdf.round(6).sort_values(sort_cols).index].reset_index(drop=True)


def _normalize_type(data_type: pa.DataType) -> object:
    return [data_type.value_type] if pa.types.is_list(data_type) else data_type


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared with a tolerance and must not be NaN.
    """
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert _normalize_type(actual_field.type) == _normalize_type(
            expected_field.type
        ), actual_field.name
        if pa.types.is_floating(actual_field.type):
            assert not np.isnan(
                actual[actual_field.name].drop_null().to_numpy()
            ).any(), actual_field.name
    pd.testing.assert_frame_equal(
        _sort_rows(actual), _sort_rows(expected), rtol=1e-9, atol=1e-9
    )


def assert_matches_sql(actual: pa.Table, statement: str, data_dir: str) -> None:
    assert_same_rows(actual, run_sql(statement, data_dir))


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC using the Mann-Whitney U statistic."""
    n_pos = (labels == 1).sum()
    n_neg = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / n_pos / n_neg


def quadratic_weighted_kappa(labels, predictions) -> float:
    """Compute quadratic weighted kappa from its definition, using all label-prediction pairs."""
    classes = np.union1d(labels, predictions)
    i = np.searchsorted(classes, labels)
    j = np.searchsorted(classes, predictions)
    return 1 - np.mean((i - j) ** 2) / np.mean(np.subtract.outer(i, j) ** 2)


def rmsle(labels: pd.Series, predictions: pd.Series) -> float:
    return float(np.sqrt(np.mean((np.log1p(labels) - np.log1p(predictions)) ** 2)))


def spearman_correlation(left: pd.Series, right: pd.Series) -> float:
    valid_mask = left.notna() & right.notna()
    return left[valid_mask].rank().corr(right[valid_mask].rank())


def compute_donor_distances(receiver: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """Return the mean squared difference between the receiver and each donor.

    Only columns that are non-missing in both rows count; the distance is NaN if there are none.
    """
    squared_diffs = (donors - receiver) ** 2
    with np.errstate(invalid="ignore"):
        return (
            np.nansum(squared_diffs, axis=1) / (~np.isnan(squared_diffs)).sum(axis=1)
        ).round(9)


def read_predictions(folder: JobFolder, name: str = "predictions") -> pd.DataFrame:
    """Read a job's latest CSV output in filename order, parsing ids as strings."""
    path = Path(folder.path(name))
    files = [path] if path.is_file() else sorted(path.glob("*.csv"))
    return pd.concat(
        [pd.read_csv(file, dtype={"id": str}) for file in files], ignore_index=True
    )


def assert_predictions_written(
    folder: JobFolder,
    label_col: str,
    ids: pd.Series,
    values: pd.Series,
    name: str = "predictions",
) -> None:
    written = read_predictions(folder, name)
    assert list(written) == ["id", label_col] and len(written) == len(ids)
    assert dict(zip(written.id, written[label_col])) == pytest.approx(
        dict(zip(ids.astype(str), values))
    )


def validate_and_join_input(
    result: pd.DataFrame, data_dir: str, table: str
) -> pd.DataFrame:
    """Assert that the result has each input id exactly once, then join the input table on id."""
    input_pdf = read_pandas(data_dir, table)
    assert sorted(result.id) == sorted(input_pdf.id)
    return result.merge(input_pdf, on="id", suffixes=("", "_given"))

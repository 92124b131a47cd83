"""Jobs and queries for each dataset, composed from the operators.

Each is a function that takes a SparkSession and a data directory and returns a DataFrame. Jobs that
write output also take an ``output_dir``, which defaults to a new shared scratch directory. Queries
expressible in plain SQL have a reference ``.sql`` file of the same name next to the code, for the tests.
"""

from importlib.resources import files


def get_reference_sql(dataset: str, name: str) -> str:
    """Return the DuckDB SQL equivalent to the named query of a dataset."""
    return files(__name__).joinpath(dataset, f"{name}.sql").read_text(encoding="utf-8")

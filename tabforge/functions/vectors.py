"""MLlib vectors built from array columns, and read as such."""

import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, unwrap_udt, when

_SPARSE, _DENSE = 0, 1


def vector_entries(name: str) -> Column:
    """A vector column as arrays. Dense vectors are read as they are stored, without an object being made per row."""
    stored = unwrap_udt(name)
    return when(stored["type"] == _DENSE, stored["values"]).otherwise(
        vector_to_array(col(name))
    )


def sparse_vector(size: int, places: Column, values: Column) -> Column:
    """A sparse vector with the given values at the given rising places.

    SQL has no constructor for vectors, and MLlib's encoders keep metadata per place, which a
    long-tailed vocabulary outgrows. So whole Arrow batches are relabelled, without being copied.
    """

    @arrow_udf(VectorUDT())
    def as_vectors(indices: pa.Array, entries: pa.Array) -> pa.Array:
        kinds = pa.repeat(pa.scalar(_SPARSE, pa.int8()), len(indices))
        sizes = pa.repeat(pa.scalar(size, pa.int32()), len(indices))
        return pa.StructArray.from_arrays(
            [kinds, sizes, indices, entries], VectorUDT.sqlType().names
        )

    return as_vectors(places, values)

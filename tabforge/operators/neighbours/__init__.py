"""K-nearest neighbours (KNN) imputation of missing values.

A *receiver* is a row with missing values and a *donor* is a training row. Their distance is the mean
squared difference over the columns that are non-null in both, unscaled and rounded to nine decimals.
Donors are selected separately for each missing value: the nearest ones that are non-null in that column.

``imputer`` is the pipeline stage, backed by the Spark jobs in ``index`` and ``search``. Their tasks use
``blocks`` to partition donors, ``routing`` to select candidate blocks for a receiver, ``pivots`` to select
candidate donors within a block, ``compare`` to search a block, and ``sweep`` to iterate over blocks.
"""

__all__ = []

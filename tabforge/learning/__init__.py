"""Model training, validation, tuning, ensembling and explanation on top of MLlib.

Column names follow MLlib's conventions, so its estimators can be used throughout: models train on
``features`` and ``label`` and add ``prediction``. Cross-validation also reads ``fold``.
"""

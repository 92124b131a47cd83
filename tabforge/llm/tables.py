"""Schemas for the tables in a corpus directory."""

from tabforge.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)

# Evaluation items that must not leak into a training set.
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})

# Binary labels (0 or 1) for a subset of the documents.
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})

PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})

EMBEDDINGS = Table(
    "embeddings", {"vec_id": "bigint", "embedding": "array<float>", "label": "int"}
)

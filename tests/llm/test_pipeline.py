"""End-to-end tests for the corpus pipeline. The texts are synthetic and the credential is fake."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tabforge.llm.bpe import BytePairVocabulary, decode
from tabforge.runtime import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, row_counts, documents, generate_text


def write_corpus(spark, data_dir, rows, benchmark_texts):
    docs_df = documents(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    create_small_df(
        spark, enumerate(benchmark_texts), "item_id bigint, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return docs_df


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_text = generate_text(1, 2_000)
    benchmark_text = generate_text(2, 20)
    text_before_secret = generate_text(3, 50)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (2, clean_text.replace(" ", "\t")),
        (3, f"{generate_text(4, 50)} {benchmark_text}"),
        (4, f"{text_before_secret} password: made-up-password"),
        (5, "buy now " * 50),
        (None, generate_text(5, 50)),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    docs_df = write_corpus(spark, tmp_path, rows, [benchmark_text])
    tokens_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    ids_by_stage = [sorted(row.doc_id or 0 for row in df.collect()) for df in stage_dfs]
    assert ids_by_stage == [[0, 1, 1, 2, 3, 4], [0, 1, 3, 4], [0, 1, 4], [0, 1, 4]]
    assert all(row.n_chars == len(row.text) for row in stage_dfs[-1].collect())
    decoded_df = tokens_df.withColumn(
        "text", decode("token_ids", BytePairVocabulary.from_file()).cast("string")
    )
    expected = [
        (1, clean_text, True),
        (4, f"{text_before_secret} [REDACTED]", True),
        (None, generate_text(5, 50), True),
    ]
    assert row_counts(decoded_df, "doc_id", "text", "lossless") == dict.fromkeys(
        expected, 1
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality_rules", [3, 4, 4, None]),
        ("simhash_near_dedup", [1, 3, 4, None]),
        ("benchmark_decontamination", [1, 2, 4, 4, None]),
        ("secret_scan", [1, 2, 3, 4, 4, None]),
        ("byte_bpe", [1, 2, 3, 4, 4, None]),
    ],
)
def test_each_stage_handles_null_empty_long_and_duplicate_rows(
    spark, tmp_path, stage, kept
):
    benchmark_text = generate_text(1, 20)
    benign_text = (
        f"{generate_text(2, 30)} 3.14159265358979323846 at commit {'0a1b2c3d' * 5}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, f"{generate_text(3, 60_000)} {benchmark_text}"),
        (4, benign_text),
        (4, benign_text),
        (None, generate_text(4, 30)),
    ]
    write_corpus(spark, tmp_path, [], [benchmark_text])
    docs_df = documents(spark, rows)
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, str(tmp_path))
    if stage == "byte_bpe":
        assert row_counts(result_df, "doc_id", "lossless") == Counter(
            (key, True) for key in kept
        )
    else:
        assert result_df.columns == docs_df.columns
        assert row_counts(result_df, "doc_id", "text") == Counter(
            (key, dict(rows)[key]) for key in kept
        )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

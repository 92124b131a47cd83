"""Test token counts and BPE token IDs against Hugging Face tokenizers and tiktoken."""

import base64
import hashlib
import random
from collections import Counter
from itertools import batched

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tabforge.llm.bpe import BytePairVocabulary, decode, encode
from tabforge.llm.pair_merges import PairMerger, merge_bytes
from tabforge.llm.perfect_hash import PerfectHash
from tabforge.llm.pre_tokens import (
    SPLIT_PATTERN,
    get_pre_tokenizer,
    find_chars_unknown_to_tiktoken,
)
from tabforge.llm.queries import token_count_report, token_round_trip
from tabforge.llm.token_counts import count_tokens
from tabforge.llm.vocabulary_files import read_vocabulary
from tabforge.runtime import create_small_df
from tests.llm.support import row_counts, documents, generate_text, with_edge_case_rows
from tests.support import plan_of, read_pandas


@pytest.fixture(scope="module")
def count_at_once():
    tokenizer = Tokenizer.from_str(read_vocabulary("byte_bpe_50k.json"))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def library_ids():
    lines = map(str.split, read_vocabulary("byte_bpe_multi_50k.tiktoken").splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def awkward_rows():
    """Return rows where a chunk boundary is likely to split a contraction, a special token or a long run."""
    rng = random.Random(5)
    fragments = [
        "'ll",
        "'",
        "l",
        "s",
        " ",
        "  ",
        "\n",
        "\u00a0",
        "<|endoftext|>",
        "<|",
        "the",
        "é",
        "漢",
        "😀",
        "12",
        "!",
    ]
    fragments += find_chars_unknown_to_tiktoken()[:1]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(250)]
    return with_edge_case_rows(
        [
            *texts,
            "a" * 3_000,
            " " * 700 + "x",
            "'s" * 300,
            "<|endoftext|>" * 40,
            generate_text(1, 1_500),
        ]
    )


@pytest.mark.parametrize(
    ("chunk_chars", "overlap"), [(1, 1), (7, 3), (50, 20), (16_384, 64)]
)
def test_token_counts_are_independent_of_chunking(
    spark, awkward_rows, count_at_once, chunk_chars, overlap
):
    count_col = count_tokens("text", chunk_chars=chunk_chars, overlap=overlap).alias(
        "n"
    )
    actual = row_counts(
        documents(spark, awkward_rows).select("doc_id", count_col), "doc_id", "n"
    )
    assert actual == Counter((key, count_at_once(text)) for key, text in awkward_rows)


def test_short_and_long_texts_use_merge_rules_from_tokenizer_file(spark, tmp_path):
    # A synthetic tokenizer where "abc" is in the vocabulary but unreachable through BPE merges.
    tokens = [*pre_tokenizers.ByteLevel.alphabet(), "bc", "ab", "abc"]
    tokenizer = Tokenizer(
        models.BPE(
            {t: i for i, t in enumerate(tokens)}, [("b", "c"), ("a", "b"), ("ab", "c")]
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "merges.json"))
    docs_df = documents(
        spark, [(num_lines, "abc\n" * num_lines) for num_lines in (1, 4_096, 4_097)]
    )
    counts = docs_df.select(
        "doc_id", count_tokens("text", str(tmp_path / "merges.json"))
    ).collect()
    assert dict(counts) == {1: 3, 4_096: 12_288, 4_097: 12_291}


def test_rejects_tokenizer_incompatible_with_chunking():
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens("text", "word_bpe_49k.json")


def test_token_ids_match_tiktoken_and_round_trip(spark, awkward_rows, library_ids):
    vocabulary = BytePairVocabulary.from_file()
    rows = [*awkward_rows, (-1, "ab" * 50_000), (-2, generate_text(2, 200_000))]
    encoded_df = documents(spark, rows).select(
        "text", encode("text", vocabulary).alias("ids")
    )
    results = encoded_df.withColumn("decoded", decode("ids", vocabulary)).collect()
    assert len(results) == len(rows)
    for text, ids, decoded in results:
        assert ids == library_ids(text or "") and decoded == (text or "").encode()


@pytest.mark.parametrize(
    "pattern", [SPLIT_PATTERN, f"(?:{SPLIT_PATTERN})"], ids=["by_runs", "by_pattern"]
)
def test_pre_tokenization_matches_tiktoken_across_code_points(library_ids, pattern):
    # A contraction is a separate token after a letter or digit; after other symbols, its apostrophe joins the symbol.
    code_points = [
        code_point for code_point in range(0x40000) if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in chunk)
        for chunk in batched(code_points, 64)
    ]
    actual = (
        BytePairVocabulary.from_file(pattern=pattern)
        .encode_batch(pa.array(texts))
        .to_pylist()
    )
    assert [
        text[0]
        for text, ids in zip(texts, actual, strict=True)
        if ids != library_ids(text)
    ] == []


@pytest.fixture(scope="module")
def splitters():
    return get_pre_tokenizer(SPLIT_PATTERN), get_pre_tokenizer(f"(?:{SPLIT_PATTERN})")


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"''stlrevmdS  \n\u00a01!é漢😀", "'ll", "'re"]),
            max_size=12,
        ).map("".join)
    )
)
def test_run_based_splitter_matches_regex_splitter(splitters, texts):
    run_splits, regex_splits = (
        splitter.split(pa.array(["it'", *texts])[1:]).to_pylist()
        for splitter in splitters
    )
    assert run_splits == regex_splits


@pytest.mark.parametrize("seed", range(3))
def test_vectorized_merge_matches_scalar_merge_for_random_ranks(seed):
    rng = random.Random(seed)

    def generate_word(min_length, max_length):
        return bytes(rng.choices(b"abc", k=rng.randint(min_length, max_length)))

    tokens = sorted(
        {bytes([byte]) for byte in range(256)}
        | {generate_word(2, 5) for _ in range(60)}
    )
    rng.shuffle(tokens)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    pieces = [generate_word(0, 70) for _ in range(6_000)]
    assert PairMerger(ranks).merge(pa.array(pieces)).to_pylist() == [
        list(merge_bytes(p, ranks)) for p in pieces
    ]


def test_invalid_token_ids_decode_to_null(spark):
    ids_df = create_small_df(
        spark, zip([None, [1, None], [-1], [10**6], []]), "ids array<int>"
    )
    assert ids_df.select(decode("ids", BytePairVocabulary.from_file())).collect() == [
        (None,)
    ] * 4 + [(b"",)]


@settings(deadline=None)
@given(
    st.lists(st.binary(max_size=6), min_size=1, unique=True),
    st.lists(st.binary(max_size=6)),
)
def test_hash_is_minimal_and_perfect(keys, probe_keys):
    table = PerfectHash(pa.array(keys))
    assert sorted(table.slots(pa.array(keys))) == list(range(len(keys)))
    assert list(table.find(pa.array(keys + probe_keys))) == [
        keys.index(v) if v in keys else -1 for v in keys + probe_keys
    ]


def test_reports_match_reference_tokenizers_without_shuffle(
    spark, tiny_data, count_at_once, library_ids
):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    counts_df = token_count_report(spark, tiny_data)
    round_trip_df = token_round_trip(spark, tiny_data)
    assert all(
        plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
        for plan in map(plan_of, (counts_df, round_trip_df))
    )
    texts = sorted(read_pandas(tiny_data, "documents").set_index("doc_id").text.items())
    for (key, text), count_row, round_trip_row in zip(
        texts, sorted(counts_df.collect()), sorted(round_trip_df.collect()), strict=True
    ):
        num_tokens = count_at_once(text)
        ids = library_ids(text)
        assert count_row == (key, len(text.encode()), num_tokens, num_tokens > 1024)
        assert round_trip_row == (
            key,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(text),
        )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert empty_df.select(count_tokens("text")).collect() == []
    assert (
        empty_df.select(encode("text", BytePairVocabulary.from_file())).collect() == []
    )

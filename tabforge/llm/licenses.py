"""Licence detection by a positional index of rare words, in built-in functions only.

One scan counts how many documents hold each licence word. Each template is then indexed under
its words of highest inverse document frequency (IDF), with their offsets. In a second scan every
such word in a document votes for the place where its template would begin. Where all of a
template's indexed words agree, the key phrases are verified and the wording is scored. No text
is shuffled, and the index depends on the templates' size alone.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    concat,
    contains,
    explode,
    flatten,
    forall,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from tabforge.functions.columns import col, constant
from tabforge.llm.columns import with_columns_evaluated_once, lower_ascii, sanitize_text
from tabforge.llm.license_templates import SEPARATOR, TEMPLATES, LicenseTemplate

INDEXED_WORDS = 3

_POSTINGS_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"
_CATALOGUE_SCHEMA = (
    "array<struct<label: string, length: int, slack: int, indexed: int, phrases: array<string>,"
    " shares: array<struct<word: string, share: double>>>>"
)


def scan_licenses(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.5,
) -> DataFrame:
    """One row per input row: the key, ``n_words`` and its licence ``matches`` in text order.

    A match has the ``template``'s number, its ``label``, the word at which it would ``start``
    (from 0) and a ``score``: the IDF-weighted share of the template's words found there. Only words
    of a key phrase are indexed, so the index loses no match. A null or empty text has no words and
    no matches, repeated rows and null keys are reported as they come, and other columns are ignored.
    Texts of any length are scanned whole, and an empty table gives an empty one.
    """
    words = array_remove(split(lower_ascii(sanitize_text(text)), SEPARATOR), "")
    rows = documents.select(col(key).alias("id"), explode(array(words)).alias("words"))
    postings, entries = _build_index(templates, _compute_idf(rows, templates))
    catalogue = constant(entries, _CATALOGUE_SCHEMA)

    voted = with_columns_evaluated_once(rows, votes=_lookup_postings(postings))
    aligned = with_columns_evaluated_once(voted, candidates=_find_candidates(catalogue))
    verified = F.filter(
        "candidates",
        lambda found: _has_key_phrases(found, catalogue[found["template"]]),
    )
    scored = transform(
        verified, lambda found: _score_candidate(found, catalogue[found["template"]])
    )
    return aligned.select(
        F.col("id").alias(key),
        size("words").cast("bigint").alias("n_words"),
        F.filter(scored, lambda match: match["score"] >= min_score).alias("matches"),
    )


def _compute_idf(
    rows: DataFrame, templates: Sequence[LicenseTemplate]
) -> dict[str, float]:
    """The smoothed IDF of every licence word over all documents."""
    vocabulary = sorted(
        {word for template in templates for word in template.parse()[0]}
    )
    present = array_distinct(F.filter("words", lambda word: word.isin(vocabulary)))
    # The empty word stands for the document itself, so that the same scan counts the documents.
    counted = (
        rows.select(explode(array_append(present, "")).alias("word"))
        .groupBy("word")
        .count()
    )
    holders = defaultdict(int, counted.collect())
    return {
        word: 1 + math.log((1 + holders[""]) / (1 + holders[word]))
        for word in vocabulary
    }


def _build_index(
    templates: Sequence[LicenseTemplate], idf: dict[str, float]
) -> tuple[dict, list]:
    """Postings for the rarest words of each template's most telling key phrase, and what verification needs."""
    postings, catalogue = defaultdict(list), []
    for number, template in enumerate(templates):
        words, phrases = template.parse()
        weights = [idf[word] for word in words]
        telling = max(
            phrases, key=lambda phrase: sum(weights[phrase.start : phrase.stop])
        )
        indexed = sorted(telling, key=weights.__getitem__, reverse=True)[:INDEXED_WORDS]
        for offset in indexed:
            postings[words[offset]].append({"template": number, "offset": offset})
        distinct = dict(zip(words, weights))
        total = sum(distinct.values())
        catalogue.append(
            {
                "label": template.label,
                "length": len(words),
                "slack": template.slack,
                "indexed": len(indexed),
                "phrases": [
                    f" {' '.join(words[phrase.start : phrase.stop])} "
                    for phrase in phrases
                ],
                "shares": [
                    {"word": word, "share": weight / total}
                    for word, weight in distinct.items()
                ],
            }
        )
    return postings, catalogue


def _lookup_postings(postings: dict) -> Column:
    """The sorted (start, template) pairs that the document's indexed words point to."""
    index = constant(postings, _POSTINGS_SCHEMA)
    words = F.col("words")
    places = F.filter(
        sequence(lit(0), size(words)),
        lambda place: get(words, place).isin(list(postings)),
    )

    def votes_of(place: Column) -> Column:
        return transform(
            index[words[place]],
            lambda posting: struct(
                (place - posting["offset"]).alias("start"),
                posting["template"].alias("template"),
            ),
        )

    return sort_array(flatten(transform(places, votes_of)))


def _find_candidates(catalogue: Column) -> Column:
    """The places where all of a template's postings meet, each with the ``passage`` of words around it."""
    votes, words = F.col("votes"), F.col("words")
    unanimous = F.filter(
        votes,
        lambda vote, i: get(votes, i + catalogue[vote["template"]]["indexed"] - 1)
        == vote,
    )

    def with_passage(vote: Column) -> Column:
        entry = catalogue[vote["template"]]
        first = greatest(vote["start"] - entry["slack"], lit(0))
        end = least(vote["start"] + entry["length"] + entry["slack"], size(words))
        # Inside a lambda, ``slice`` would copy all of the document's words for every candidate.
        return vote.withField(
            "passage", transform(sequence(first, end - 1), lambda place: words[place])
        )

    return transform(unanimous, with_passage)


def _has_key_phrases(candidate: Column, entry: Column) -> Column:
    passage = concat(lit(" "), array_join(candidate["passage"], " "), lit(" "))
    return forall(entry["phrases"], lambda phrase: contains(passage, phrase))


def _score_candidate(candidate: Column, entry: Column) -> Column:
    found = F.filter(
        entry["shares"], lambda item: array_contains(candidate["passage"], item["word"])
    )
    score = aggregate(found, lit(0.0), lambda total, item: total + item["share"])
    return struct(
        candidate["template"].alias("template"),
        entry["label"].alias("label"),
        greatest(candidate["start"], lit(0)).cast("bigint").alias("start"),
        F.round(score, 9).alias("score"),
    )

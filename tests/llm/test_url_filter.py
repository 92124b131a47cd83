"""Test URL filtering against a brute-force match of every URL with every rule. All hosts are synthetic."""

import random
import re
from collections import Counter

import pytest

from tabforge.llm.queries import get_reference_sql, url_verdicts
from tabforge.llm.url_filter import apply_url_rules
from tabforge.runtime import create_small_df
from tests.llm.support import row_counts, with_conflicting_columns
from tests.support import assert_matches_sql, plan_of

RULES = "verdict string, host string, path string"


def pages(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "page_id bigint, url string")
    )


def judged(url, rules):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return (
        host,
        path,
        *(
            max(matching_rules)[2:]
            if matching_rules
            else (None, "allow" if host else "block")
        ),
    )


def test_longest_matching_rule_takes_precedence(any_spark):
    rng = random.Random(3)

    def random_host():
        return ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))

    def random_path():
        return "".join(["/", *rng.choices("/aé😀", k=rng.randint(0, 4))]) * (
            rng.random() < 0.9
        )

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path())
        for _ in range(150)
    ]
    rules += [
        (("allow", "block")[n % 2], "deep.test", "/" + "x" * n) for n in range(140)
    ]
    rules += [
        ("allow", "both.test", "/"),
        ("block", "both.test", "/"),
        ("allow", "both.test", "/"),
    ]
    urls = [
        f"http://{random_host()}{random_path()}{rng.choice(['', '?q=/a', '#/a'])}"
        for _ in range(400)
    ]
    urls += [f"https://WWW.Deep.test/{'x' * n}" for n in range(0, 150, 7)] + [
        "http://both.test/"
    ] * 250
    urls += [
        None,
        "",
        "a/b",
        "://",
        "x:///a",
        "http://É/",
        "http://a:80/",
        "http://a./",
        "http://a/" + "a\n" * 50_000,
    ]
    rows = [*enumerate(urls), (0, urls[0]), (0, urls[1]), (None, urls[2])]

    rules_df = create_small_df(
        any_spark, [*rules, ("block", None, "/"), ("block", "", None)], RULES
    )
    result = apply_url_rules(pages(any_spark, rows), rules_df)
    assert row_counts(result, *result.columns) == Counter(
        (page_id, *judged(url, rules)) for page_id, url in rows
    )


def test_handles_empty_inputs_and_rejects_invalid_verdicts(spark):
    single_page_df = pages(spark, [(1, "http://a.test/")])
    assert apply_url_rules(
        single_page_df, create_small_df(spark, [], RULES), default="block"
    ).first()[3:] == (None, "block")
    assert (
        apply_url_rules(
            pages(spark, []), create_small_df(spark, [("block", "test", None)], RULES)
        ).collect()
        == []
    )
    with pytest.raises(Exception, match="verdict must be"):
        apply_url_rules(
            single_page_df, create_small_df(spark, [("maybe", "test", "/")], RULES)
        )


def test_report_matches_reference_sql_without_python_udfs(spark, small_data):
    report = url_verdicts(spark, small_data)
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian|SinglePartition", plan_of(report)
    )
    assert_matches_sql(report.toArrow(), get_reference_sql("url_verdicts"), small_data)

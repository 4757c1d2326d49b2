import random
import re

import pytest
from pyspark.errors import PySparkException

from tallymill.llm.url_filter import apply_url_rules
from tests.llm.support import ascii_lower, with_conflicting_columns
from tests.support import get_physical_plan

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def brute_force_verdict(url, rules):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in (
            (ascii_lower(h), p or "", v) for h, p, v in rules if h
        )
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def test_nested_rules_match_brute_force(spark, many_tasks):
    rng = random.Random(13)

    def make_host():
        return ".".join(
            rng.choices(["a", "ab", "a-b", "B", "É", ""], k=rng.randint(1, 4))
        )

    def make_path():
        fragments = ["/", "/", "x", "X", ".", "\U0010ffff", "long" * 9]
        return "/" + "".join(rng.choices(fragments, k=rng.randrange(5)))

    rules = [
        (make_host(), make_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    rules += [
        ("a", None, "allow"),
        ("a", "", "block"),
        (None, "/", "block"),
        ("b/x", "", "block"),
    ]
    urls = [
        f"http://{make_host()}{make_path()}{rng.choice(['', '?q=/x', '#://b/'])}"
        for _ in range(1500)
    ]
    urls += ["https://ab.a/x"] * 700 + [
        None,
        "",
        "a/x",
        "://",
        "x://a",
        "x://a:80/",
        "x://a?/",
    ]
    urls += ["x://u@b/\n/x", "x://b/" + "x" * 100_000]
    result = apply_url_rules(
        spark.createDataFrame(enumerate(urls), PAGES_SCHEMA),
        spark.createDataFrame(rules, RULES_SCHEMA),
    )
    actual = [tuple(row[2:]) for row in sorted(result.collect())]
    assert actual == [brute_force_verdict(url, rules) for url in urls]
    assert len({rule for _, _, rule, _ in actual}) > 50
    assert not re.search("Python|NestedLoop|Cartesian", get_physical_plan(result))


def test_preserves_duplicate_rows_and_conflicting_columns(spark):
    pages = spark.createDataFrame(
        [(None, "http://a.org/")] * 2 + [(1, "http://aorg/")], PAGES_SCHEMA
    )
    pages = with_conflicting_columns(pages, "host", "path", "rule", "verdict", "word")
    result = apply_url_rules(
        pages, spark.createDataFrame([("org", "/", "allow")], RULES_SCHEMA), "block"
    )
    assert result.columns == pages.columns
    assert sorted(row.verdict for row in result.collect()) == [
        "allow",
        "allow",
        "block",
    ]


def test_accepts_empty_inputs_and_rejects_invalid_verdict(spark):
    pages = spark.createDataFrame([(1, "http://a/")], PAGES_SCHEMA)
    rules = spark.createDataFrame([("a", "/", "maybe")], RULES_SCHEMA)
    assert apply_url_rules(pages, rules.limit(0)).first()[2:] == (
        "a",
        "/",
        None,
        "allow",
    )
    assert apply_url_rules(pages.limit(0), rules.limit(0)).collect() == []
    with pytest.raises(PySparkException, match="no valid verdict"):
        apply_url_rules(pages, rules)

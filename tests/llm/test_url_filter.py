"""The Bloom filter cascade is exact over its key universe, and the longest matching URL rule applies."""

import random

import pyarrow as pa
import pytest

from gridhaul.llm import url_filter
from gridhaul.llm.kernels.bloom import fingerprints
from tests.llm.support import with_conflicting_columns
from tests.support import to_sorted_tuples

# All hosts and URLs are synthetic test data.
RULE_SCHEMA = "host string, path string, verdict string"
RULE_ROWS = [
    ("org", "/", "allow"),
    ("Example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "de/", "block"),
    ("b.com", "/d", "allow"),
    ("net", None, "allow"),
    ("net", "", "block"),
    (None, "/", "block"),
    ("", "", "block"),
    ("info", "/", None),
    ("org", "/", "allow"),
]
LONG_HOST = "a." * 5000 + "com"
LONG_PATH = "/de/" + "x" * 50_000
CASES = [
    (
        "http://a.EXAMPLE.org/es/1?x#y",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("https://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org?q=/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("http://É.com/de/x://b.org/", "É.com", "/de/x://b.org/", "com/de/", "block"),
    ("http://b.com/de/", "b.com", "/de/", "b.com/d", "allow"),
    ("://net", "net", "", "net", "block"),
    ("http://a.info/\nx", "a.info", "/\nx", None, "allow"),
    (f"http://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "com/de/", "block"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_applies_longest_matching_rule_without_join_or_shuffle(spark):
    pages_df = spark.createDataFrame(
        enumerate(case[0] for case in CASES), "n int, url string"
    )
    result_df = url_filter.apply_url_rules(
        with_conflicting_columns(pages_df),
        spark.createDataFrame(RULE_ROWS, RULE_SCHEMA),
    )
    actual = to_sorted_tuples(result_df, "n", "url", "host", "path", "rule", "verdict")
    assert [row[1:] for row in actual] == CASES
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_verdicts_match_brute_force_on_random_urls(spark):
    rng = random.Random(28)

    def generate_host_and_path(max_length: int) -> tuple[str, str]:
        labels, path = (
            rng.choices("ab/"[:n], k=rng.randint(1, max_length)) for n in (2, 3)
        )
        return ".".join(labels), "/" + "".join(path)

    rules = {
        generate_host_and_path(3): rng.choice(["allow", "block"]) for _ in range(60)
    }
    expected = set()
    for host, path in (generate_host_and_path(5) for _ in range(2000)):
        matches = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        rule = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        expected.add(
            (f"http://{host}{path}", rule and "".join(rule), rules.get(rule, "allow"))
        )
    pages_df = spark.createDataFrame([row[:1] for row in expected], "url string")
    rules_df = spark.createDataFrame(
        [(*rule, verdict) for rule, verdict in rules.items()], RULE_SCHEMA
    )
    assert (
        set(
            to_sorted_tuples(
                url_filter.apply_url_rules(pages_df, rules_df), "url", "rule", "verdict"
            )
        )
        == expected
    )


def test_handles_empty_pages_and_empty_rules(spark):
    pages_df = spark.createDataFrame([("http://a.org/",)], "url string")
    rules_df = spark.createDataFrame(RULE_ROWS, RULE_SCHEMA)
    assert url_filter.apply_url_rules(pages_df.limit(0), rules_df).count() == 0
    unmatched_df = url_filter.apply_url_rules(
        pages_df, rules_df.limit(0), default="block"
    )
    assert to_sorted_tuples(unmatched_df, "rule", "verdict") == [(None, "block")]


def test_later_cascade_levels_eliminate_all_false_positives(spark):
    universe = spark.range(20_000).selectExpr("id", "string(id) AS key")
    members = universe.where("id % 9 = 0").select("key")
    cascade = url_filter.build_cascade(
        members, universe.select("key"), first_error_rate=0.3
    )
    key_hashes = fingerprints(pa.array(map(str, range(20_000))))
    assert len(cascade.levels) > 3 and len(cascade.levels[0].passing(key_hashes)) > 4000
    assert cascade.contains(key_hashes).tolist() == [n % 9 == 0 for n in range(20_000)]
    with pytest.raises(ValueError, match="exceed"):
        url_filter.build_cascade(members, members, max_bytes=100)

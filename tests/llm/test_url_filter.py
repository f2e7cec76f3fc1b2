"""Test URL filtering against a brute-force reference implementation. All hosts are fictional."""

import random
import re

import duckdb
import pytest

from marketloom.llm import queries, queries_sql
from marketloom.llm.url_filter import UrlRuleMatcher
from tests.comparing import assert_same_rows, rows

RULES = "host string, path string, verdict string"
PAGES = "page_id long, url string"


def reference_url_filter(url: str | None, rules: list[tuple]) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matches = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matches, default=("allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize(
    "layout",
    [{}, {"file_bytes": 4000, "digest_bits": 3}, {"mapped_bytes": 0}],
    ids=["mapped", "colliding", "joined"],
)
def test_longest_matching_rule_takes_precedence(frame, layout):
    rng = random.Random(0)

    def random_host() -> str:
        return (
            ".".join(rng.choices(["a", "b", "ab", "é", ""], k=rng.randint(1, 4))) or "c"
        )

    def random_path() -> str:
        return "".join(
            rng.choices(["/", "/a", "/ab", "/é", "/a.b"], k=rng.randrange(3))
        )

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    urls = [
        f"x://{random_host().replace('a', rng.choice('aA'))}{random_path()}{rng.choice(['', '?/a', '#'])}"
        for _ in range(1500)
    ]
    expected = [
        (page_id, *reference_url_filter(url, rules)) for page_id, url in enumerate(urls)
    ]
    assert (
        rows(
            UrlRuleMatcher(frame(rules, RULES), **layout).judge(
                frame(list(enumerate(urls)), PAGES)
            )
        )
        == expected
    )
    assert len({(rule is None, verdict) for *_, rule, verdict in expected}) == 3


@pytest.mark.parametrize("layout", [{}, {"mapped_bytes": 0}], ids=["mapped", "joined"])
def test_handles_edge_case_rules_and_pages(frame, layout):
    rules = [
        *[("Ads.TEST", None, "block"), ("ads.test", "ok", "allow")],
        *[
            ("both.test", "/", "allow"),
            ("both.test", "/", "block"),
            ("both.test", "/", "block"),
        ],
        *[
            (None, "/", "block"),
            ("", "", "block"),
            ("test", "/", None),
            ("test", "/", "maybe"),
        ],
    ]
    long_path = "/ok" + "x" * 1_000_000
    urls = [
        None,
        "",
        "ads.test/",
        "http://ADS.test",
        f"http://ads.test{long_path}",
        "http://bads.test/?u=http://ads.test/",
    ]
    pages_df = frame(
        [*enumerate(urls), *[(6, "a://both.test/\n")] * 2, (None, "://ads.test#/ok")],
        PAGES,
    )
    pages_df = pages_df.selectExpr(
        "*",
        *(
            f"1 AS {name}"
            for name in ("host", "path", "rule", "verdict", "digests", "row")
        ),
    )
    matcher = UrlRuleMatcher(frame(rules, RULES).selectExpr("*", "1 AS rule"), **layout)
    assert rows(matcher.judge(pages_df)) == [
        (None, "ads.test", "", "ads.test", "block"),
        *[(page_id, "", "", None, "allow") for page_id in range(3)],
        (3, "ads.test", "", "ads.test", "block"),
        (4, "ads.test", long_path, "ads.test/ok", "allow"),
        (5, "bads.test", "/", None, "allow"),
        *[(6, "both.test", "/\n", "both.test/", "block")] * 2,
    ]
    assert rows(matcher.allowed(pages_df, otherwise="block")) == rows(
        pages_df.where("page_id = 4")
    )


def test_handles_empty_rules_or_pages(frame):
    assert rows(
        UrlRuleMatcher(frame([], RULES)).judge(frame([(1, "a://b/c")], PAGES))
    ) == [(1, "b", "/c", None, "allow")]
    assert (
        UrlRuleMatcher(frame([("b", "/", "block")], RULES))
        .judge(frame([], PAGES))
        .isEmpty()
    )


def test_url_verdicts_match_sql_without_shuffling_or_reading_html(spark, small_market):
    verdicts_df = queries.url_verdicts(spark, small_market)
    assert not re.search(
        "Exchange|html", verdicts_df._jdf.queryExecution().executedPlan().toString()
    )
    pages = duckdb.read_parquet(f"{small_market}/pages.parquet")
    assert_same_rows(
        verdicts_df.toArrow(),
        pages.query("pages", queries_sql.URL_VERDICTS).to_arrow_table(),
        1,
    )

import random

import pyarrow as pa
import pytest

from tallyhouse.llm.queries import url_filter
from tallyhouse.llm.statements import load_sql
from tallyhouse.llm.urls import ALLOW, BLOCK, MAX_RULE_CHARS, UrlRule, apply_url_rules
from tests.compare import assert_same_rows, run_duckdb_query
from tests.llm.texts import table, with_conflicting_columns

# All URLs in these tests are synthetic.
PAGE_SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string()})


def collect_url_verdicts(spark, urls, rules, default=ALLOW):
    pages_df = with_conflicting_columns(
        table(spark, enumerate(urls), PAGE_SCHEMA), "host path rule verdict"
    )
    return [
        tuple(row[2:])
        for row in sorted(apply_url_rules(pages_df, rules, default).collect())
    ]


def test_url_filter_matches_reference_sql_on_sample_pages(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        url_filter(spark, data_dir), run_duckdb_query(load_sql("url_filter"), data_dir)
    )


def test_trie_lookup_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path(max_depth):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_depth)))
        return host, "".join(
            rng.choices(["/", "/a", "/ab", "/b"], k=rng.randint(0, max_depth))
        )

    def brute_force_verdict(host, path):
        matching_rules = [
            (
                len(r.host + r.path),
                len(r.host),
                r.verdict == BLOCK,
                r.host + r.path,
                r.verdict,
            )
            for r in rules
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        return host, path, *max(matching_rules, default=(None, ALLOW))[-2:]

    rules = [
        UrlRule(rng.choice([ALLOW, BLOCK]), *generate_host_and_path(3))
        for _ in range(60)
    ]
    url_parts = [generate_host_and_path(4) for _ in range(2000)]
    results = collect_url_verdicts(
        spark, [f"https://{host}{path}" for host, path in url_parts], rules
    )
    assert results == [brute_force_verdict(*parts) for parts in url_parts]


def test_handles_edge_case_urls(spark):
    long_path = "/x" * 200_000
    cases = {
        None: ("", "", None, BLOCK),
        "": ("", "", None, BLOCK),
        "site.test/a": ("", "", None, BLOCK),
        "x://site.test": ("site.test", "", None, BLOCK),
        "x://site.test?u=y://site.test/": ("site.test", "", None, BLOCK),
        "x://mysite.test/": ("mysite.test", "/", None, BLOCK),
        "X://É.SITE.Test/A\nb#c?d": ("É.site.test", "/A\nb", "site.test/", ALLOW),
        f"://site.test{long_path}": ("site.test", long_path, "site.test/", ALLOW),
    }
    results = collect_url_verdicts(
        spark, [*cases, *cases], [UrlRule(ALLOW, "Site.test", "/")], default=BLOCK
    )
    assert results == [*cases.values()] * 2
    assert collect_url_verdicts(spark, [], []) == []


@pytest.mark.parametrize(
    "rule",
    [
        UrlRule("maybe", "a"),
        UrlRule(ALLOW, "a/b"),
        UrlRule(ALLOW, "a", "/" * MAX_RULE_CHARS),
    ],
    ids=["verdict", "host", "size"],
)
def test_rejects_invalid_rules(spark, rule):
    with pytest.raises(ValueError):
        collect_url_verdicts(spark, [], [rule])

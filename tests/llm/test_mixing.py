from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from tallyhouse.llm.mixing import (
    WILDCARD,
    LEVELS,
    Mixture,
    sample_mixture,
    allocate_leaf_budgets,
    mix_documents,
)
from tests.compare import assert_same_rows
from tests.llm.texts import documents, generate_text, table, with_conflicting_columns

SUPPLY = [
    ("web", "en", "big", 10_000),
    ("web", "en", "small", 50),
    ("web", "de", "scarce", 100),
    ("books", "en", "novels", 1_000),
    (None, None, None, 1_000),
]
WEIGHTS = {("web",): 3, (None,): 0, (WILDCARD, "en"): 2}


@pytest.mark.parametrize(
    ("mixture", "expected"),
    [
        # No shortfall: split 3:1 across domains, 2:1 across languages and evenly across sources.
        (Mixture(WEIGHTS, tokens=120), [30, 30, 30, 30]),
        # The small source is 50 tokens short; they are reallocated only to its sibling.
        (Mixture(WEIGHTS, tokens=400), [150, 50, 100, 100]),
        # German is 100 tokens short even with two epochs; they are reallocated within the domain.
        (Mixture(WEIGHTS, tokens=1_200, max_epochs=2), [600, 100, 200, 300]),
        # Books are 1,000 tokens short; they are reallocated to the other domain.
        (Mixture(WEIGHTS, tokens=8_000), [6_850, 50, 100, 1_000]),
        # The budget exceeds the corpus size, but zero-weight domains remain excluded.
        (Mixture(WEIGHTS, share=2), [10_000, 50, 100, 1_000]),
        # A weight for an exact path overrides the wildcard weight.
        (Mixture(WEIGHTS | {("web", "en"): 1}, tokens=160), [30, 30, 60, 40]),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, mixture, expected):
    schema = pa.schema({**dict.fromkeys(LEVELS, pa.string()), "available": pa.int64()})
    budgets_df = allocate_leaf_budgets(table(spark, SUPPLY, schema), mixture).select(
        "source", "budget"
    )
    assert_same_rows(
        budgets_df, zip(["big", "small", "scarce", "novels"], expected, strict=True)
    )


def test_samples_each_source_in_seeded_epoch_order_until_budget_is_met(
    spark, as_if_huge
):
    token_counts = {n: 1 + n % 9 for n in range(330)}
    rows = [
        (n, generate_text(n, size), "en", "hot" if n < 300 else None)
        for n, size in token_counts.items()
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows), "domain tokens epoch budget"
    ).repartition(3)
    sampled_df = sample_mixture(
        docs_df, Mixture(tokens=700, max_epochs=3, seed=5), lit("web")
    )

    doc_epochs_df = docs_df.selectExpr(
        "source", "explode(sequence(0L, 2L)) AS epoch", "doc_id"
    )
    ordered_df = doc_epochs_df.orderBy("epoch", expr("xxhash64(5L, epoch, doc_id)"))
    tokens_by_source, expected = Counter(), []
    for source, epoch, doc_id in ordered_df.collect():
        if tokens_by_source[source] < 350:
            tokens_by_source[source] += token_counts[doc_id]
            expected.append((doc_id, "web", "en", source, token_counts[doc_id], epoch))
    assert {row[-1] for row in expected} == {0, 1, 2}
    assert_same_rows(sampled_df, expected)


def test_mixing_preserves_columns_and_repeats_documents_once_per_epoch(spark):
    long_text = generate_text(0, 100_000)
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, None),
        (3, " "),
        (4, long_text),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(table(spark, rows), "domain tokens")
    mixed_df = mix_documents(docs_df, Mixture(share=5, max_epochs=2))
    assert mixed_df.columns == docs_df.columns
    assert_same_rows(
        mixed_df.select("doc_id", "text"), [(1, "a b"), (4, long_text)] * 2
    )


def test_empty_input_returns_no_samples(spark):
    assert sample_mixture(documents(spark, []), Mixture(), "source").collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Mixture({("web",): -1})

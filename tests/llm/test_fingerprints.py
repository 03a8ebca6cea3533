import re
from statistics import mean

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.fingerprints import Fingerprinter, as_hex, with_fingerprints
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    mutate_words,
    shingle_set,
    table,
    with_conflicting_columns,
)


def estimate_similarities(spark, fingerprinter, pairs):
    pairs_df = table(spark, [(pair_id, *pair) for pair_id, pair in enumerate(pairs)])
    left, right = (fingerprinter.fingerprint(col(name)) for name in ("text", "lang"))
    rows = pairs_df.select("doc_id", fingerprinter.similarity(left, right)).collect()
    return [estimate for _, estimate in sorted(rows)]


def jaccard(left_text, right_text):
    a = shingle_set(left_text, 5)
    b = shingle_set(right_text, 5)
    return len(a & b) / len(a | b)


@pytest.mark.parametrize(
    ("method", "words"),
    [
        (Fingerprinter(), 16),
        (Fingerprinter(), 600),
        (Fingerprinter(bins=512, bits=1), 150),
    ],
)
def test_estimates_are_unbiased_for_sparse_and_dense_bins(spark, method, words):
    texts = [generate_text(seed, words) for seed in range(80)]
    pairs = [
        (text, mutate_words(text, 1 + n * words // 900, n))
        for n, text in enumerate(texts)
    ]
    estimates = estimate_similarities(spark, method, pairs)
    errors = [
        estimate - jaccard(*pair)
        for estimate, pair in zip(estimates, pairs, strict=True)
    ]
    assert abs(mean(errors)) < 0.02
    assert max(map(abs, errors)) < 0.2


def test_unrelated_texts_have_low_similarity_even_with_one_shingle(spark):
    pairs = [
        (generate_text(n, words), generate_text(n + 100, words))
        for n in range(40)
        for words in (2, 200)
    ]
    estimates = estimate_similarities(spark, Fingerprinter(), pairs)
    assert min(estimates) == 0
    assert max(estimates) < 0.12


def test_long_texts_are_not_truncated(spark):
    prefix = generate_text(0, 60_000)
    pair = (
        f"{prefix} {generate_text(1, 30_000)}",
        f"{prefix} {generate_text(2, 30_000)}",
    )
    assert estimate_similarities(spark, Fingerprinter(), [pair]) == [
        pytest.approx(0.5, abs=0.15)
    ]


def test_fingerprints_match_for_identical_texts_and_for_all_blank_texts(spark):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), "fingerprint"
    )
    actual_df = with_fingerprints(docs_df).select("doc_id", as_hex(col("fingerprint")))
    fingerprints = [row[1] for row in sorted(actual_df.collect())]
    assert all(
        re.fullmatch("[0-9a-f]{128}", fingerprint) for fingerprint in fingerprints
    )
    assert fingerprints[: len(EDGE_CASE_TEXTS)] == fingerprints[len(EDGE_CASE_TEXTS) :]
    assert len(set(fingerprints[:3])) == 1
    assert len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 2
    assert with_fingerprints(documents(spark, [])).count() == 0


def test_fingerprinting_uses_no_shuffle_or_python_udfs(spark, data_root):
    docs_df = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    assert not re.search(
        "Exchange|Python|Arrow", get_executed_plan(with_fingerprints(docs_df))
    )

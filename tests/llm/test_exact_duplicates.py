import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import xxhash64

from tallyhouse.llm import exact_duplicates
from tallyhouse.llm.exact_duplicates import (
    Snapshot,
    find_batch_duplicates,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tallyhouse.llm.fuse import FuseFilter
from tallyhouse.llm.queries import exact_dedup
from tallyhouse.llm.statements import load_sql
from tests.compare import assert_same_rows, run_duckdb_query
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def brute_force_exact_duplicates(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id)
        )
    return [
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            sha256(normalized.encode()).hexdigest(),
        )
        for normalized, group in groups.items()
        for _, doc_id in group
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(-(2**63), 2**63, size + 500_000)
    fuse_filter = FuseFilter.build(np.tile(keys[:size], 2))
    assert fuse_filter.may_contain(keys[:size]).all()
    assert fuse_filter.may_contain(keys[size:]).sum() < 25
    assert size < 100_000 or 8 * fuse_filter.slots.nbytes < 19.5 * size


def test_exact_dedup_matches_reference_sql_on_sample_corpus(spark, data_root):
    corpus_dir = str(data_root / "sf0.01")
    assert_same_rows(
        exact_dedup(spark, corpus_dir),
        run_duckdb_query(load_sql("exact_dedup"), corpus_dir),
    )


def test_finds_exact_duplicates_despite_hash_collisions_and_skew(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(exact_duplicates, "_bucket", lambda name: xxhash64(name) % 7)
    long_text = generate_text(0, 200_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["hot text", "hot  text", "h ottext "] * 60,
        "Hot text",
    ]
    texts += [
        long_text,
        f"{long_text} ",
        f"{long_text}.",
        *(generate_text(n, 5) for n in range(30)),
    ]
    actual_df = find_exact_duplicates(documents(spark, texts), batches=3)
    assert_same_rows(actual_df, brute_force_exact_duplicates(texts))


def test_deduplicates_batch_against_sealed_snapshots(spark, tmp_path):
    filler_rows = [(n, str(n)) for n in range(50, 90)]
    january_df = table(spark, [(1, "a b"), (2, "old"), (3, "old"), *filler_rows])
    february_df = table(spark, [(4, "c  d"), (5, "other")])
    Snapshot.seal(january_df, str(tmp_path / "january"), keys_per_filter=10)
    snapshots = [
        Snapshot.open(january_df, str(tmp_path / "january")),
        Snapshot.seal(february_df, str(tmp_path / "february")),
    ]
    batch_df = table(
        spark, [(6, "a  b"), (7, "cd"), (8, "new"), (9, "new"), (10, "alone")]
    )
    assert_same_rows(
        find_batch_duplicates(batch_df, snapshots).select(
            "doc_id", "keep_id", "group_size"
        ),
        [(1, 6, 2), (6, 6, 2), (4, 4, 2), (7, 4, 2), (8, 8, 2), (9, 8, 2), (10, 10, 1)],
    )
    assert snapshots[0].screen(spark.range(10_000).toDF("bucket")).count() < 5
    with pytest.raises(AnalysisException, match="already exists"):
        Snapshot.seal(batch_df, str(tmp_path / "january"))


def test_drop_exact_duplicates_keeps_all_columns_and_one_row_per_id(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "ab"), (3, None), (4, ""), (None, "no id")]
    docs_df = with_conflicting_columns(
        table(spark, rows), "kept bucket sha256 n_chars bytes count"
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [(1, "a b"), (3, None)])


def test_empty_table_has_no_duplicates(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0

import random
from itertools import combinations, pairwise

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import near_duplicates
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.likeness import SimilarityConfig
from tallyhouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tallyhouse.llm.queries import near_dedup
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    lowest_reachable,
    generate_text,
    mutate_words,
    shingle_set,
    table,
    with_conflicting_columns,
)


def brute_force_near_duplicates(docs, shingle_size, threshold_pct):
    shingles = {doc_id: shingle_set(text, shingle_size) for doc_id, text in docs}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    labels = lowest_reachable(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in labels.items()
    ]


def test_sample_corpus_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    docs = pq.read_table(data_dir / "documents.parquet").to_pydict()
    expected = brute_force_near_duplicates(
        zip(docs["doc_id"], docs["text"], strict=True), 3, 85
    )
    assert not all(is_kept for *_, is_kept in expected)
    assert_same_rows(near_dedup(spark, str(data_dir)), expected)


def test_splitting_large_buckets_into_small_blocks_preserves_matches(spark):
    base_text = generate_text(1, 120)
    boilerplate = generate_text(2, 100)
    long_text = generate_text(3, 120_000)
    chain = [generate_text(4, 100)]
    for step in range(12):
        chain.append(mutate_words(chain[-1], 2, step))
    words = generate_text(5, 22).split()
    texts = [
        *(mutate_words(base_text, 1 + n % 6, n) for n in range(70)),
        *(f"{boilerplate} {generate_text(100 + n // 2, 30)} {n}" for n in range(40)),
        *chain,
        *[base_text.upper()] * 30,
        # Sharing 17 of 20 shingles is exactly at the threshold; 14 of 17 is just below it.
        *(" ".join(words[:count]) for count in (22, 19, 16)),
        *(
            long_text,
            mutate_words(long_text, 500, 0),
            f"{long_text} {generate_text(6, 30_000)}",
        ),
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(0).shuffle(texts)
    rows = [(index - 50, text) for index, text in enumerate(texts)]
    result_df = find_near_duplicates(
        table(spark, rows), SimilarityConfig(3, 0.85), block_docs=8
    )
    assert_same_rows(result_df, brute_force_near_duplicates(rows, 3, 85))


@pytest.fixture
def shipped(monkeypatch):
    """Record the number of documents assigned to comparison tiles in each pass."""
    counts = []
    original_tiles = near_duplicates._tiles

    def spy_on_tiles(blocks_df):
        tiles_df = original_tiles(blocks_df)
        counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(near_duplicates, "_tiles", spy_on_tiles)
    return counts


def test_templated_documents_are_compared_with_template_but_not_each_other(
    spark, shipped
):
    # Documents from the same template have similarity 0.80 to each other and 0.89 to the template.
    templates = [generate_text(1, 100), generate_text(2, 100)]
    templated_texts = [
        f"{templates[n % 2]} {generate_text(100 + n, 12)}" for n in range(500)
    ]
    rows = list(enumerate([*templated_texts, templates[0]]))
    result_df = find_near_duplicates(
        table(spark, rows), SimilarityConfig(3, 0.85), block_docs=8
    )
    assert_same_rows(result_df, brute_force_near_duplicates(rows, 3, 85))
    assert result_df.where("kept").count() == 251
    first_pass_count, second_pass_count = shipped
    assert second_pass_count <= 2 * first_pass_count


def test_templated_documents_match_at_exact_threshold(spark):
    # Two documents sharing 102 shingles match if they have at most 18 unshared shingles in total.
    suffix_lengths = [[12] * 40 + [9, 9], [12] * 40 + [11, 7], [13] * 40 + [18, 19, 0]]
    texts = [
        f"{generate_text(template_id, 104)} {generate_text(1000 * template_id + n, num_words)}"
        for template_id, lengths in enumerate(suffix_lengths, 1)
        for n, num_words in enumerate(lengths)
    ]
    result_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(3, 0.85), block_docs=4
    )
    assert_same_rows(result_df, brute_force_near_duplicates(enumerate(texts), 3, 85))
    assert result_df.where("NOT kept").count() == 1 + 1 + 41


def test_deduplication_preserves_columns_and_keeps_one_row_per_id(spark):
    text = generate_text(1, 200)
    rows = [
        (1, text),
        (1, text),
        (2, mutate_words(text, 2, 0)),
        (3, "short"),
        (3, "longer"),
        (4, None),
    ]
    docs_df = with_conflicting_columns(
        table(spark, [*rows, (None, "no id")]), "kept pivot row n_shingles count"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [(1, text), (3, "longer"), (4, None)]
    )


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_connected_components_handles_long_chain_and_high_degree_node(
    spark, as_if_huge
):
    chain = random.Random(0).sample(range(24), 24)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (600, 601),
    ]
    labels = lowest_reachable({node for edge in edges for node in edge}, edges)
    result_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert_same_rows(
        result_df, [(node, root) for node, root in labels.items() if node != root]
    )

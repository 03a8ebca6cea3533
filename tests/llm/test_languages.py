import math
import random
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.character_models import Grams, KneserNey, compute_surprisals
from tallyhouse.llm.languages import LanguageIdentifier
from tallyhouse.llm.queries import language_id
from tests.llm.texts import documents, generate_text, table, with_conflicting_columns

ALPHABETS = {"aa": "abcdeé", "bb": "defghü"}


def decode_ngrams(ngrams):
    return ["".join(map(chr, row)) for row in ngrams.distinct[ngrams.occurrences]]


def reference_ngram_probability(counts, ngram):
    if not ngram:
        return 2**-16
    counts_of_counts = Counter(counts.values())
    discount = (counts_of_counts[1] + 1) / (
        counts_of_counts[1] + 2 * counts_of_counts[2] + 2
    )
    backoff_prob = reference_ngram_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    context_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return backoff_prob
    return (
        max(counts[ngram] - discount, 0) + discount * len(context_counts) * backoff_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(n, 150, alphabet), lang)
        for n in range(60)
        for lang, alphabet in ALPHABETS.items()
    ]
    invalid_rows = [
        (0, None, "cc"),
        (0, "123", "dd"),
        (None, generate_text(0, 99, "xyz"), None),
    ]
    return table(spark, rows + invalid_rows)


@pytest.fixture(scope="module")
def identifier(labelled):
    return LanguageIdentifier.train(
        with_conflicting_columns(labelled, "held_back gram guess")
    )


def test_ngrams_contain_only_letters_and_respect_text_boundaries():
    ngrams = Grams.of(pa.array(["Ab, 12 É!", "", "?", "c"]), 3)
    assert decode_ngrams(ngrams) == ["  a", " ab", "ab ", "b é", " é ", "  c", " c "]
    assert ngrams.counts.tolist() == [5, 0, 0, 2]


def test_kneser_ney_matches_reference_and_sums_to_one():
    train_ngrams = Grams.of(pa.array([generate_text(0, 80, "abcd"), "abab abab"]), 3)
    model = KneserNey.fit(train_ngrams.distinct, np.bincount(train_ngrams.occurrences))
    test_ngrams = Grams.of(pa.array([generate_text(1, 20, "abcdx")]), 3)
    counts = Counter(decode_ngrams(train_ngrams))
    expected = [
        -math.log2(reference_ngram_probability(counts, ngram))
        for ngram in decode_ngrams(test_ngrams)
    ]
    assert compute_surprisals([model], test_ngrams.distinct)[
        0, test_ngrams.occurrences
    ] == pytest.approx(expected)
    ab_continuations = np.array([[97, 98, code_point] for code_point in range(2**16)])
    assert np.exp2(
        -compute_surprisals([model], ab_continuations)
    ).sum() == pytest.approx(1)


def test_identifies_and_accepts_held_out_sample_documents(spark, data_root):
    corpus_dir = data_root / "sf0.01"
    docs = pq.read_table(corpus_dir / "documents.parquet").to_pydict()
    true_labels = dict(zip(docs["doc_id"], docs["lang"], strict=True))
    predictions = language_id(spark, str(corpus_dir)).collect()
    held_out = [row for row in predictions if row.held_out]
    assert len(predictions) == len(true_labels)
    assert (
        sum(row.lang_pred == true_labels[row.doc_id] for row in held_out)
        >= 0.98 * len(held_out)
        > 0
    )
    assert sum(row.rejected for row in held_out) <= 0.02 * len(held_out)
    assert all(0 <= row.score <= 1 for row in predictions)


def test_scores_full_text_and_rejects_unknown_languages_and_letterless_texts(
    spark, identifier
):
    mostly_bb = f"{generate_text(1, 500, ALPHABETS['aa'])} {generate_text(2, 400_000, ALPHABETS['bb'])}"
    texts = [
        generate_text(99, 30, ALPHABETS["aa"]).upper(),
        mostly_bb,
        generate_text(3, 30, "жзиклм"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, None, "", "12 ?"]), "score rejected length"
    )
    predictions = sorted(identifier.label(docs_df).collect())
    assert sorted(identifier.models) == ["aa", "bb"]
    assert [row.rejected for row in predictions] == [
        False,
        False,
        True,
        True,
        True,
        True,
    ]
    assert [row.lang_pred for row in predictions[:2]] == ["aa", "bb"]
    assert predictions[2].lang_pred in ALPHABETS
    assert {(row.lang_pred, row.score) for row in predictions[3:]} == {("und", 0.0)}
    assert (
        sorted(identifier.accepted(docs_df).collect()) == sorted(docs_df.collect())[:2]
    )


def generate_synthetic_language_text(seed, alphabet):
    return " ".join(
        random.Random(seed).choices(generate_text(0, 150, alphabet).split(), k=200)
    )


# Synthetic test data: a language in another script, one in the same script, and random letters.
UNKNOWN_LANGUAGE_GENERATORS = {
    "cyrillic": lambda seed: generate_synthetic_language_text(
        seed, "абвгдежзиклмнопрстуя"
    ),
    "latin": lambda seed: generate_synthetic_language_text(seed, "aeiouyjklmnpstv"),
    "junk": lambda seed: generate_text(seed, 300, ascii_lowercase),
}


@pytest.mark.parametrize("kind", UNKNOWN_LANGUAGE_GENERATORS)
@pytest.mark.parametrize("share", [0.001, 0.01, 0.05])
def test_rejects_mislabelled_outliers_and_keeps_clean_documents(
    spark, data_root, kind, share
):
    clean_docs = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pylist()
    rows = [(row["doc_id"], row["text"], row["lang"]) for row in clean_docs]
    outliers = [
        (-1 - n, UNKNOWN_LANGUAGE_GENERATORS[kind](n), "en")
        for n in range(math.ceil(share * len(clean_docs)))
    ]
    docs_df = table(spark, rows + outliers)
    accepted_ids = [
        row.doc_id
        for row in LanguageIdentifier.train(docs_df).accepted(docs_df).collect()
    ]
    assert min(accepted_ids) >= 0
    assert len(accepted_ids) >= 0.995 * len(clean_docs)


def test_accepts_single_document_corpus(spark):
    docs_df = table(spark, [(1, generate_text(0, 50), "aa")])
    assert LanguageIdentifier.train(docs_df).accepted(docs_df).count() == 1


def test_ngram_limit_is_shared_across_languages(labelled):
    models = LanguageIdentifier.train(labelled, max_grams=600).models.values()
    sizes = [len(model.levels[-1][0].hashes) for model in models]
    assert sum(sizes) == 600
    assert min(sizes) > 200


def test_pruning_preserves_estimates_and_moves_pruned_mass_to_backoff(
    labelled, identifier
):
    pruned = LanguageIdentifier.train(labelled, max_grams=600)
    model_sets = (
        [trained.models, *trained.without_fold] for trained in (pruned, identifier)
    )
    initial_ngrams = np.array([[32, 32, 32, code_point] for code_point in range(2**16)])
    for pruned_models, full_models in zip(*model_sets, strict=True):
        for lang in ALPHABETS:
            for (pruned_table, _), (full_table, _) in zip(
                pruned_models[lang].levels, full_models[lang].levels, strict=True
            ):
                assert pruned_table.values == pytest.approx(
                    full_table.get(pruned_table.hashes, np.nan)
                )
            assert pruned_models[lang].total == full_models[lang].total
            assert np.exp2(
                -compute_surprisals([pruned_models[lang]], initial_ngrams)
            ).sum() == pytest.approx(1)


def test_predicts_undetermined_without_training_data(spark):
    untrained = LanguageIdentifier.train(documents(spark, []))
    assert untrained.label(documents(spark, ["some text"])).first().lang_pred == "und"
    assert untrained.label(documents(spark, [])).collect() == []

"""Language identification using per-language character n-gram models, with calibrated rejection."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from statistics import NormalDist, median_low

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    sqrt,
    struct,
    xxhash64,
)

from tallyhouse.llm.batches import (
    sizes_to_offsets,
    slice_by_size,
    split_batches,
    utf8_bytes,
)
from tallyhouse.llm.character_models import Grams, KneserNey, compute_surprisals
from tallyhouse.llm.corpus import ensure_parallelism, text_or_empty
from tallyhouse.llm.pruned_models import fit_pruned
from tallyhouse.scratch import materialize, materialize_measured, scratch_scope

UNDETERMINED = "und"

_BATCH_BYTES = 1 << 21
# Text length, in characters, at which sampling noise affects cross-entropy as much as style does.
_SHORT_TEXT = 100
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rarity double, length long"
)
_NUM_FOLDS = 4
# Training subsets: all texts, then one subset with each fold held out.
_SUBSETS = ["all", *(f"without_{fold}" for fold in range(_NUM_FOLDS))]

_Models = dict[str, KneserNey]


@dataclass(frozen=True)
class _Norm:
    """Per-language outlier thresholds: a metric's ``typical`` value and ``tolerated`` excess."""

    measure: str
    typical: dict[str, float] = field(default_factory=dict)
    tolerated: dict[str, float] = field(default_factory=dict)

    @classmethod
    def of(
        cls, predictions: DataFrame, metric: str, tail_prob: float, min_excess: float
    ) -> "_Norm":
        """Fit thresholds from the median and median absolute deviation, both robust to outliers."""

        def compute_medians(value: Column) -> dict[str, float]:
            return dict(correct_by_lang.agg(percentile_approx(value, 0.5)).collect())

        correct_by_lang = predictions.where("lang_pred = lang").groupBy("lang")
        norm = cls(metric, compute_medians(col(metric)))
        deviations = compute_medians(F.abs(norm._excess(struct(*predictions.columns))))
        factor = NormalDist().inv_cdf(1 - tail_prob) / NormalDist().inv_cdf(0.75)
        tolerances = {
            lang: max(factor * mad, min_excess) for lang, mad in deviations.items()
        }
        return replace(norm, tolerated=tolerances)

    def exceeded_by(self, prediction: Column) -> Column:
        return self._excess(prediction) > _lookup_by_language(
            self.tolerated, prediction
        )

    def _excess(self, prediction: Column) -> Column:
        """Return the bits above the language's median, down-weighted for short texts."""
        weight = sqrt(prediction["length"] / (prediction["length"] + _SHORT_TEXT))
        return (
            prediction[self.measure] - _lookup_by_language(self.typical, prediction)
        ) * weight


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, their out-of-fold variants, and calibrated rejection thresholds."""

    order: int
    models: _Models
    without_fold: list[_Models]
    norm: _Norm = _Norm("cross_entropy")

    @classmethod
    @scratch_scope()
    def train(
        cls,
        docs: DataFrame,
        order: int = 4,
        max_grams: int = 2_000_000,
        false_rejection_rate: float = 0.001,
        min_excess: float = 1.0,
    ) -> "LanguageIdentifier":
        """Train on all rows where both ``text`` and ``lang`` are non-null.

        Every text is counted in full. The models keep ``max_grams`` n-grams in total, those most
        frequent within their language, which bounds the data collected and sent to tasks. They are
        estimated from all n-grams, and the pruned probability mass backs off to lower orders.

        Texts are assigned to folds by hash. Here and in ``label``, each is scored by models fitted
        to the other folds, so neither it nor its duplicates leak into the counts. The models fitted
        to all texts are used only as a fallback when the other folds are empty.

        Mislabelled texts in another language would still raise each other's likelihood across
        folds. As a minority, though, their n-grams are rare for that label, so rarity outliers are
        excluded and the models refitted. The outliers are then scored like any other text.

        The threshold targets ``false_rejection_rate`` for normally distributed cross-entropies, but
        never rejects a text within ``min_excess`` bits per character of the language's median.
        """
        if order < 2:
            raise ValueError("The order must be 2 or more")
        labelled = docs.selectExpr(
            "string(lang) AS lang", "string(text) AS text"
        ).dropna()
        labelled = ensure_parallelism(
            labelled.withColumn("text_hash", xxhash64("text"))
        )

        def fit_and_score(texts: DataFrame) -> tuple["LanguageIdentifier", DataFrame]:
            models, *without_fold = _fit_subsets(texts, order, max_grams)
            fitted = cls(order, models, without_fold)
            scored = texts.withColumn("guess", fitted._guess())
            return fitted, materialize(scored.select("lang", "text_hash", "guess.*"))

        identifier, predictions = fit_and_score(labelled)
        rarity_norm = _Norm.of(predictions, "rarity", false_rejection_rate, min_excess)
        outliers = predictions.where(
            rarity_norm.exceeded_by(struct(*predictions.columns))
        )
        outliers, num_outliers = materialize_measured(
            outliers.select("text_hash").distinct()
        )
        if num_outliers:
            identifier, predictions = fit_and_score(
                labelled.join(outliers, "text_hash", "left_anti")
            )
        norm = _Norm.of(predictions, "cross_entropy", false_rejection_rate, min_excess)
        return replace(identifier, norm=norm)

    def label(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` to every row.

        Only ``text`` is read, without truncation. The language with the fewest bits per character
        is predicted, with ties broken by name, and ``score`` is its normalised per-character
        likelihood. A text above that language's threshold keeps its prediction but is rejected. A
        text that is null or has no letters is ``und`` with score 0 and rejected, as is every text
        if no model was trained. Duplicate rows are kept, and columns with these names are replaced.
        """
        prediction = self._guess()
        columns = {
            name: prediction[name] for name in ("lang_pred", "score", "cross_entropy")
        }
        return ensure_parallelism(docs).withColumns(
            columns | {"rejected": self._rejects(prediction)}
        )

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Return the rows that ``label`` does not reject, with their columns unchanged."""
        return ensure_parallelism(docs).where(~self._rejects(self._guess()))

    def _rejects(self, prediction: Column) -> Column:
        return coalesce(
            self.norm.exceeded_by(prediction), prediction["cross_entropy"].isNull()
        )

    def _guess(self) -> Column:
        order = self.order
        fold_models = [models or self.models for models in self.without_fold]

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict(texts: pa.Array, folds: pa.Array) -> pa.Array:
            sizes = pc.binary_length(texts).to_numpy()
            folds = folds.to_numpy()
            results = []
            for fold in np.unique(folds):
                rows = np.flatnonzero(folds == fold)
                for chunk in slice_by_size(sizes[rows], _BATCH_BYTES):
                    results.append(
                        _predict_language(
                            texts.take(rows[chunk]), fold_models[fold], order
                        )
                    )
            return pa.concat_arrays(results).take(
                np.argsort(np.argsort(folds, kind="stable"))
            )

        return predict(text_or_empty(), _assign_fold())


def _assign_fold() -> Column:
    return pmod(xxhash64(text_or_empty()), _NUM_FOLDS)


def _lookup_by_language(values: dict[str, float], prediction: Column) -> Column:
    """Look up the predicted language's value, or the median if it had too few texts to get one."""
    lang_array = lit(list(values))
    value_array = lit(list(values.values()))
    by_lang = map_from_arrays(
        lang_array.cast("array<string>"), value_array.cast("array<double>")
    )
    fallback = median_low(values.values()) if values else None
    return coalesce(by_lang[prediction["lang_pred"]], lit(fallback))


def _fit_subsets(labelled: DataFrame, order: int, max_grams: int) -> list[_Models]:
    counts, num_grams = materialize_measured(_count_ngrams(labelled, order))
    if num_grams > max_grams:
        return fit_pruned(counts, _SUBSETS, order, max_grams)
    collected = counts.toArrow()
    return [_fit(collected, subset, order) for subset in _SUBSETS]


def _count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language, with one count column for each training subset."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_keys = batch.select(["lang", "fold"]).to_pandas()
            for (lang, fold), rows in group_keys.groupby(
                ["lang", "fold"]
            ).indices.items():
                for chunk in split_batches([batch.take(rows)], _BATCH_BYTES):
                    yield _count_batch(Grams.of(chunk["text"], order), lang, fold)

    texts = labelled.select("lang", "text", _assign_fold().alias("fold"))
    partial_counts = texts.mapInArrow(
        count_partition, "lang string, gram binary, fold long, times long"
    )
    sums = [
        "sum(times)",
        *(f"sum(IF(fold = {fold}, 0, times))" for fold in range(_NUM_FOLDS)),
    ]
    return (
        partial_counts.groupBy("lang", "gram")
        .agg(*map(expr, sums))
        .toDF("lang", "gram", *_SUBSETS)
    )


def _count_batch(grams: Grams, lang: str, fold: int) -> pa.RecordBatch:
    counts = np.bincount(grams.occurrences)
    gram_type = pa.binary(grams.distinct.itemsize * grams.distinct.shape[1])
    buffers = [None, pa.py_buffer(grams.distinct.tobytes())]
    packed = pa.Array.from_buffers(gram_type, len(counts), buffers)
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(counts)),
            "gram": packed.cast(pa.binary()),
            "fold": np.full(len(counts), fold, np.int64),
            "times": counts,
        }
    )


def _fit(counts: pa.Table, count_col: str, order: int) -> _Models:
    observed = counts.filter(pc.field(count_col) > 0)
    models = {}
    for lang in sorted(observed["lang"].unique().to_pylist()):
        lang_counts = observed.filter(pc.field("lang") == lang)
        packed, _ = utf8_bytes(lang_counts["gram"].combine_chunks())
        models[lang] = KneserNey.fit(
            packed.view("<u4").reshape(-1, order), lang_counts[count_col].to_numpy()
        )
    return models


def _predict_language(texts: pa.Array, models: _Models, order: int) -> pa.StructArray:
    grams = Grams.of(texts, order)
    best_index = np.full(len(texts), len(models))
    score = np.zeros(len(texts))
    entropy = np.full(len(texts), np.nan)
    rarity = entropy.copy()
    nonempty = np.flatnonzero(grams.counts)
    if models and len(nonempty):
        starts = sizes_to_offsets(grams.counts)[nonempty]
        total_bits = [
            np.add.reduceat(bits[grams.occurrences], starts)
            for bits in compute_surprisals(list(models.values()), grams.distinct)
        ]
        entropies = np.array(total_bits) / grams.counts[nonempty]
        best_index[nonempty], entropy[nonempty] = entropies.argmin(
            axis=0
        ), entropies.min(axis=0)
        score[nonempty] = 1 / np.exp2(entropy[nonempty] - entropies).sum(axis=0)
        for model_index, model in enumerate(models.values()):
            if (is_best := best_index[nonempty] == model_index).any():
                bits = np.add.reduceat(
                    model.rarities(grams.distinct)[grams.occurrences], starts
                )
                rarity[nonempty[is_best]] = (bits / grams.counts[nonempty])[is_best]
    columns = {
        "lang_pred": pa.array([*models, UNDETERMINED]).take(best_index),
        "score": score,
        "cross_entropy": pa.array(entropy, from_pandas=True),
        "rarity": pa.array(rarity, from_pandas=True),
        "length": grams.counts,
    }
    return pa.record_batch(columns).to_struct_array()

"""Estimate Kneser-Ney models in Spark, then prune them to fit in a single process's memory."""

from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct, try_divide

from tallyhouse.llm.batches import utf8_bytes
from tallyhouse.llm.character_models import KneserNey, estimate_discount
from tallyhouse.operators.joins import lookup, lookup_each
from tallyhouse.scratch import materialize, scratch_scope

_POINT_BYTES = 4


@scratch_scope()
def fit_pruned(
    counts: DataFrame, columns: list[str], order: int, max_grams: int
) -> list[dict[str, KneserNey]]:
    """Fit a model per language for each of the count ``columns``, keyed by ``lang`` and ``gram``.

    Discounts, context totals and continuation counts are computed before pruning. The models keep
    the top ``max_grams`` n-grams and their suffixes, ranked by relative frequency within their
    language according to the first count column.
    """
    lang_totals = counts.groupBy("lang").agg(
        struct(*(F.sum(c).alias(c) for c in columns)).alias("sums")
    )
    lang_totals = materialize(lang_totals)
    inverse_freq = col("sums")[columns[0]] / col(columns[0])
    scored = lookup(counts, lang_totals, ["lang"], spread_by="gram").select(
        "lang", "gram", inverse_freq
    )
    top_ngrams = (
        scored.toDF("lang", "gram", "rarity")
        .orderBy("rarity", "lang", "gram")
        .limit(max_grams)
    )
    top_ngrams = materialize(top_ngrams.selectExpr("lang", "gram", "true AS kept"))

    ngrams = _with_lower_orders(
        counts.join(top_ngrams, ["lang", "gram"], "left"), columns, order
    )
    estimates = materialize(_with_discounted_probabilities(ngrams, columns))
    totals = dict(lang_totals.collect())
    return [_collect_models(estimates, column, totals, order) for column in columns]


def _with_lower_orders(ngrams: DataFrame, columns: list[str], order: int) -> DataFrame:
    """Add every suffix with its continuation count: the number of distinct preceding characters."""
    levels = [materialize(ngrams)]
    suffix = expr(f"substring(gram, {_POINT_BYTES + 1}) AS gram")
    continuation_counts = [
        count_if(col(column) > 0).alias(column) for column in columns
    ]
    for _ in range(order - 1):
        lower_order = (
            levels[-1]
            .groupBy("lang", suffix)
            .agg(*continuation_counts, F.max("kept").alias("kept"))
        )
        levels.append(materialize(lower_order))
    context = f"substring(gram, 1, length(gram) - {_POINT_BYTES}) AS context"
    level = f"length(gram) DIV {_POINT_BYTES} AS level"
    return reduce(DataFrame.unionByName, levels).selectExpr("*", context, level)


def _with_discounted_probabilities(ngrams: DataFrame, columns: list[str]) -> DataFrame:
    """Return the retained n-grams with their discounted conditional probabilities in ``shares``."""

    def discount_expr(column: str) -> Column:
        return estimate_discount(*(count_if(col(column) == n) for n in (1, 2))).alias(
            column
        )

    level_keys = ["lang", "level"]
    context_keys = ["lang", "context"]
    discounts = ngrams.groupBy(level_keys).agg(
        struct(*map(discount_expr, columns)).alias("discounts")
    )
    sums = struct(*(F.sum(column).alias(column) for column in columns))
    totals = ngrams.groupBy(context_keys).agg(sums.alias("totals"))
    lookup_tables = [
        (materialize(discounts), level_keys),
        (materialize(totals), context_keys),
    ]
    probs = (
        try_divide(col(column) - col("discounts")[column], col("totals")[column])
        for column in columns
    )
    probs_struct = struct(
        *(prob.alias(column) for prob, column in zip(probs, columns, strict=True))
    )
    retained = lookup_each(ngrams.where("kept"), lookup_tables, spread_by="gram")
    return retained.select(*level_keys, "gram", *columns, probs_struct.alias("shares"))


def _collect_models(
    estimates: DataFrame, column: str, totals: dict, order: int
) -> dict[str, KneserNey]:
    value_cols = col(column).alias("times"), col("shares")[column].alias("share")
    observed = (
        estimates.select("lang", "level", "gram", *value_cols)
        .where("times > 0")
        .toArrow()
    )
    return {
        lang: _build_model(
            observed.filter(pc.field("lang") == lang), totals[lang][column], order
        )
        for lang in sorted(observed["lang"].unique().to_pylist())
    }


def _build_model(estimates: pa.Table, total: int, order: int) -> KneserNey:
    levels = []
    for level in range(1, order + 1):
        rows = estimates.filter(pc.field("level") == level)
        ngram_bytes, _ = utf8_bytes(rows["gram"].combine_chunks())
        levels.append(
            (ngram_bytes.view("<u4").reshape(-1, level), rows["share"].to_numpy())
        )
    return KneserNey.of_shares(levels, rows["times"].to_numpy(), total)

"""Merchant entity resolution: map spelling variants to one canonical merchant.

Names that differ only in case, accents, spacing or punctuation share a normalised *form*. A form
within one edit of a more frequent form is merged into it if their category codes don't conflict,
their digits match, and it is either far rarer or mostly used by the same customers. A merged form
cannot itself be a merge target, so transitive matches never merge two distinct merchants.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, inline, regexp_replace

from tallyhouse.functions import measures
from tallyhouse.functions.text import (
    UNKNOWN,
    normalise_name,
    is_known,
    strip_whitespace,
)
from tallyhouse.jobs import job
from tallyhouse.models.categories import HAS_VALID_CODE
from tallyhouse.operators.joins import anti_join, lookup
from tallyhouse.operators.ranking import number_rows
from tallyhouse.operators.spelling import find_one_edit_pairs
from tallyhouse.plans.datasets import read_clean_rows
from tallyhouse.schemas import MERCHANTS
from tallyhouse.scratch import materialize

_TYPO_FREQUENCY_RATIO = 10


def resolve_merchants(clean_df: DataFrame) -> DataFrame:
    """Map each (merchant name, category code) pair to its canonical merchant.

    The canonical name is the most frequent spelling of the main form. That form's most frequent
    valid code replaces missing or malformed codes. The same name with a different valid code is a
    separate merchant. ``canonical_id`` is assigned in order of first appearance, and ``matched_by``
    is exact, formatting or typo.
    """
    visits_df = materialize(
        clean_df.where(is_known("merchant_name"))
        .groupBy(*MERCHANTS.pair, "customer_id")
        .agg(measures.row_count(), F.min("source_row").alias("first_row"))
        .withColumn("form", normalise_name("merchant_name"))
    )
    usage_aggs = (*measures.sums("n"), F.min("first_row").alias("first_row"))
    variants_df = visits_df.groupBy(*MERCHANTS.pair, "form").agg(*usage_aggs)
    rank_key = "struct(n, -first_row)"
    forms_df = materialize(
        variants_df.groupBy("form").agg(
            *usage_aggs,
            expr(f"max_by(merchant_name, {rank_key}) AS name"),
            expr(
                f"max_by(merchant_category_code, IF({HAS_VALID_CODE}, {rank_key}, NULL)) AS code"
            ),
        )
    )
    canonical_df = forms_df.select(
        col("form").alias("main"), strip_whitespace("name").alias("name"), "code"
    )
    resolved_code = (
        f"IF({HAS_VALID_CODE}, merchant_category_code, coalesce(code, '{UNKNOWN}'))"
    )
    resolved_df = materialize(
        variants_df.join(_find_typos(forms_df, visits_df), "form", "left")
        .withColumn("main", coalesce("main", "form"))
        .join(canonical_df, "main")
        .withColumn("code", expr(resolved_code))
    )
    first_seen_df = resolved_df.groupBy("main", "code").agg(
        F.min("first_row").alias("since")
    )
    return resolved_df.join(
        number_rows(first_seen_df, ["since"], "canonical_id"), ["main", "code"]
    ).selectExpr(
        *MERCHANTS.pair,
        "n",
        "canonical_id",
        "name AS canonical_name",
        "code AS canonical_code",
        "IF(main != form, 'typo', IF(merchant_name = name, 'exact', 'formatting')) AS matched_by",
    )


def _find_typos(forms_df: DataFrame, visits_df: DataFrame) -> DataFrame:
    """Map each ``form`` classified as a typo to its canonical form, ``main``."""
    a_ranks_higher = "struct(a.n, -a.first_row) > struct(b.n, -b.first_row)"
    pairs_df = materialize(
        find_one_edit_pairs(forms_df)
        .where("coalesce(a.code = b.code, true)")
        .where(
            regexp_replace("a.form", r"\P{N}", "")
            == regexp_replace("b.form", r"\P{N}", "")
        )
        .selectExpr(
            f"IF({a_ranks_higher}, b, a) AS minor",
            f"IF({a_ranks_higher}, a, b) AS major",
        )
        .selectExpr(
            "minor.form", "minor.n", "major.form AS main", "major.n AS main_rows"
        )
    )
    is_rare = f"(n * {_TYPO_FREQUENCY_RATIO} <= main_rows)"
    overlap_df = _filter_by_customer_overlap(
        pairs_df.where(f"NOT {is_rare}"), visits_df
    )
    matches_df = materialize(
        pairs_df.where(is_rare).select(overlap_df.columns).union(overlap_df)
    )
    return (
        anti_join(matches_df, matches_df.selectExpr("form AS main"), ["main"])
        .groupBy("form")
        .agg(expr("min_by(main, struct(-main_rows, main)) AS main"))
    )


def _filter_by_customer_overlap(pairs_df: DataFrame, visits_df: DataFrame) -> DataFrame:
    """Keep pairs where at least half of the rarer form's customers also use the main form."""
    customers_df = visits_df.select("form", "customer_id").dropna()
    # The collected list is bounded by the number of possible single edits of a form.
    candidates_df = pairs_df.groupBy("form").agg(
        expr("collect_list(struct(main, main_rows)) AS options")
    )
    main_customers_df = customers_df.distinct().selectExpr(
        "form AS main", "customer_id", "true AS shared"
    )
    return (
        lookup(customers_df, candidates_df, ["form"], spread_by="customer_id")
        .select("form", "customer_id", inline("options"))
        .distinct()
        .join(main_customers_df, ["main", "customer_id"], "left")
        .groupBy("form", "main", "main_rows")
        .agg(expr("2 * count(shared) >= count(*) AS is_backed"))
        .where("is_backed")
        .drop("is_backed")
    )


@job
def merchant_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve merchant spellings to canonical merchants by name, code and customer overlap."""
    return resolve_merchants(read_clean_rows(spark, data_dir))

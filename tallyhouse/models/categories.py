"""Predict merchant category codes to impute those missing from the source data.

A merchant name seen in training gets its most frequent code. Unseen names are classified by naive
Bayes over their words and the amount's magnitude. The vocabulary grows with the number of
merchants, so the model is stored as three tables to join rather than a broadcast matrix.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, inline, lit

from tallyhouse.functions import measures
from tallyhouse.functions.money import LOG_AMOUNT
from tallyhouse.functions.text import is_known
from tallyhouse.jobs import job
from tallyhouse.operators.joins import anti_join, lookup, lookup_each
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.plans.datasets import read_clean_rows
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.sources.outputs import Outputs

TRAINING_CUTOFF = date(2024, 7, 1)
HAS_VALID_CODE = r"merchant_category_code RLIKE '\\A[0-9]{4}\\z'"

# Every merchant has this token, so its counts give the prior of each code.
_WILDCARD = "*"
_TOKENS = rf"""
    explode(array_union(regexp_extract_all(lower(merchant_name), '[\\p{{L}}\\p{{N}}]+', 0),
                        array('{_WILDCARD}', 'size ' || size))) AS token
"""


class CategoryModel:
    """A merchant category classifier persisted in an output directory.

    ``train`` and ``predict`` both take the output of ``with_amount_magnitude``.
    """

    def __init__(self, outputs: Outputs):
        self._names = outputs.table("category_by_name")
        self._weights = outputs.table("category_weights")
        self._sizes = outputs.table("category_size_weights")

    def train(self, examples: DataFrame) -> None:
        labelled = examples.withColumnRenamed("merchant_category_code", "code")
        counts = materialize(labelled.groupBy("merchant_name", "size", "code").count())
        self._names.replace(
            counts.groupBy("merchant_name", "code")
            .agg(*measures.sums("count"))
            .groupBy("merchant_name")
            .agg(expr("min_by(code, struct(-count, code)) AS name_code"))
        )
        # Count each name once regardless of volume, because unseen names resemble the long tail.
        # With smoothing towards the prior, unobserved (token, code) pairs have zero weight.
        token_counts = materialize(
            counts.selectExpr("merchant_name", "code", _TOKENS)
            .groupBy("token", "code")
            .agg(count_distinct("merchant_name").alias("names"))
        )
        class_counts = token_counts.where(col("token") == _WILDCARD)
        total_names = class_counts.select(F.sum("names")).scalar()
        priors = class_counts.select(
            "code", (col("names") / total_names).alias("prior")
        )
        token_weights = materialize(
            lookup(token_counts, priors, ["code"], spread_by="token").selectExpr(
                "token",
                "code",
                "ln(prior) AS log_prior",
                f"IF(token = '{_WILDCARD}', 0, log1p(names / prior)) AS weight",
            )
        )
        self._sizes.replace(
            token_weights.where("token LIKE 'size %'").selectExpr(
                "int(substr(token, 6)) AS size", "code", "weight AS size_weight"
            )
        )
        # A code with no matching word can be predicted only if it ranks first overall or for the
        # amount's magnitude. So the wildcard and size tokens, which all names share, keep only
        # their top code as a candidate.
        is_word = expr(f"token != '{_WILDCARD}' AND token NOT LIKE 'size %'")
        sort_keys = (expr("-round(log_prior + weight, 9)"), "code")
        fallbacks = first_per_key(token_weights.where(~is_word), ["token"], *sort_keys)
        self._weights.replace(
            token_weights.where(is_word)
            .union(fallbacks.withColumn("weight", lit(0.0)))
            .groupBy("token")
            .agg(expr("collect_list(struct(code, log_prior, weight)) AS weights"))
        )

    def predict(self, transactions: DataFrame) -> DataFrame:
        """Add ``predicted_code`` and ``name_seen`` to materialized rows, ignoring their labels."""
        name_codes = self._names.read()
        feature_cols = ["merchant_name", "size"]
        unseen_merchants = anti_join(
            transactions.select(feature_cols).distinct(), name_codes, ["merchant_name"]
        )
        tokens = materialize(unseen_merchants.selectExpr(*feature_cols, _TOKENS))
        candidates = materialize(
            lookup(tokens, self._weights.read(), ["token"], spread_by="merchant_name")
            .select(*feature_cols, inline("weights"))
            .groupBy(*feature_cols, "code")
            .agg(expr("max(log_prior) + sum(weight) AS by_words"))
        )
        inferred_codes = materialize(
            lookup(
                candidates,
                self._sizes.read(),
                ["size", "code"],
                spread_by="merchant_name",
            )
            .withColumn("score", expr("round(by_words + coalesce(size_weight, 0), 9)"))
            .groupBy(feature_cols)
            .agg(expr("min_by(code, struct(-score, code)) AS guess"))
        )
        predictions = lookup_each(
            transactions,
            [(name_codes, ["merchant_name"]), (inferred_codes, feature_cols)],
            "transaction_id",
        )
        return predictions.selectExpr(
            *transactions.columns,
            "coalesce(name_code, guess) AS predicted_code",
            "name_code IS NOT NULL AS name_seen",
        )


def with_amount_magnitude(clean: DataFrame) -> DataFrame:
    """Select transactions with a known merchant name and add the amount's magnitude as ``size``."""
    return clean.where(is_known("merchant_name")).selectExpr(
        "transaction_id",
        "transaction_date",
        "merchant_name",
        "merchant_category_code",
        f"int({LOG_AMOUNT}) AS size",
    )


@scratch_scope()
def predict_categories(
    clean: DataFrame, outputs: Outputs, trained_until: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on valid codes before the cutoff, predict all other rows, and record the accuracy."""
    transactions = materialize(with_amount_magnitude(clean))
    is_training = expr(HAS_VALID_CODE) & (col("transaction_date") < lit(trained_until))
    model = CategoryModel(outputs)
    model.train(transactions.where(is_training))
    predictions = outputs.table("category_predictions").replace(
        model.predict(transactions.where(~is_training)).select(
            "transaction_id", "merchant_category_code", "predicted_code", "name_seen"
        )
    )
    accuracy = expr("avg(int(predicted_code <=> merchant_category_code)) AS accuracy")
    eval_groups = predictions.where(HAS_VALID_CODE).groupBy("name_seen")
    outputs.table("category_accuracy").replace(
        eval_groups.agg(measures.row_count(), accuracy)
    )
    return predictions


@job
def merchant_category_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict merchant category codes from names and amounts."""
    return predict_categories(
        read_clean_rows(spark, data_dir), Outputs(spark, output_dir)
    )

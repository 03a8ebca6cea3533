"""Supervised fraud scoring with logistic regression on transaction and account history features."""

from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, to_date

from tallyhouse.functions.money import LOG_AMOUNT
from tallyhouse.jobs import job
from tallyhouse.models.evaluation import evaluate_scores
from tallyhouse.operators.joins import lookup_each
from tallyhouse.operators.timeline import (
    Measure,
    Timeline,
    count,
    highest,
    lowest,
    total,
)
from tallyhouse.plans.datasets import read_clean_rows
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.session import map_concurrently
from tallyhouse.sources.outputs import Outputs
from tallyhouse.sources.tables import SavedTable

SCORING_START_DATE = date(2024, 7, 1)
INPUT_COLUMNS = (
    "transaction_id",
    "account_id",
    "timestamp",
    "amount_ngn",
    "transaction_type",
    "channel",
    "location_state",
    "device_id",
    "fraud_flag",
)

# Every feature is rounded to the nearest 0.25, and nulls are filled with 0.
_FEATURES = {
    "is_credit": "transaction_type = 'CREDIT'",
    "at_night": "hour(timestamp) < 5",
    "size": f"{LOG_AMOUNT} - 9",
    "size_for_account": f"({LOG_AMOUNT} * account_rows - account_size) / (account_rows + 1)",
    "new_account": "account_rows IS NULL",
    "in_a_burst": """timestamp - last_at BETWEEN INTERVAL 0 MINUTES AND INTERVAL 30 MINUTES
        AND account_rows <= 5 * (datediff(last_at, first_at) + 1)""",
    "away_from_home": "(account_rows - coalesce(state_rows, 0)) / (account_rows + 2)",
    "has_device": "device_id != 'UNKNOWN'",
    "new_device": """IF(device_id != 'UNKNOWN'
        AND coalesce(timestamp - device_first_at < INTERVAL 24 HOURS, true),
        account_rows / (account_rows + 5), 0)""",
}
_NUM_HASHED_FEATURES = 512


def _account_history_measures() -> dict[str, Measure]:
    """Return the aggregates that summarise an account's transaction history."""
    return {
        "account_rows": count(),
        "account_size": total(expr(LOG_AMOUNT)),
        "first_at": lowest("timestamp"),
        "last_at": highest("timestamp"),
        "state_rows": count().per("location_state"),
        "device_first_at": lowest("timestamp").per("device_id"),
    }


def features_over_time(clean: DataFrame) -> DataFrame:
    """Compute point-in-time features from prior transactions. No feature uses the label."""
    timeline = Timeline(clean.select(*INPUT_COLUMNS, "source_row"), ["account_id"])
    features_df = _with_features(timeline.before(**_account_history_measures()).rows())
    return features_df.select(
        "transaction_id", "timestamp", "fraud_flag", "channel", *_FEATURES
    )


def _with_features(rows: DataFrame) -> DataFrame:
    exprs = (
        f"coalesce(rint(double({sql}) * 4) / 4, 0) AS {n}"
        for n, sql in _FEATURES.items()
    )
    return rows.selectExpr("*", *exprs)


class AccountProfiles:
    """Persisted account aggregates over all transactions to date, used to score new ones."""

    def __init__(self, outputs: Outputs):
        key_sets = sorted(
            {
                ("account_id", *measure.subkeys)
                for measure in _account_history_measures().values()
            }
        )
        self._spark = outputs.spark
        self._tables = [
            outputs.table(f"profile_by_{keys[-1]}", keys) for keys in key_sets
        ]

    def save(self, history_df: DataFrame) -> None:
        def overwrite_table(table: SavedTable) -> None:
            table.replace(_aggregate_profiles(history_df, table.key))

        map_concurrently(self._spark, overwrite_table, self._tables)

    def add(self, rows: DataFrame, batch_id: str) -> None:
        def merge_batch(table: SavedTable) -> None:
            combine = partial(_aggregate_profiles, keys=table.key, of_profiles=True)
            table.accumulate(_aggregate_profiles(rows, table.key), combine, batch_id)

        map_concurrently(self._spark, merge_batch, self._tables)

    def features(self, rows: DataFrame) -> DataFrame:
        """Compute message features from the stored profiles and earlier messages in ``rows``."""
        measures = _account_history_measures()
        recent_measures = {
            f"recent_{name}": measure for name, measure in measures.items()
        }
        profiles = [(table.read(), table.key) for table in self._tables]
        enriched_df = lookup_each(rows, profiles, spread_by="transaction_id")
        history_df = (
            Timeline(enriched_df, ["account_id"], ["feed_row"])
            .before(**recent_measures)
            .rows()
        )
        merged_cols = {
            n: m.merge(col(f"recent_{n}"), col(n)) for n, m in measures.items()
        }
        return _with_features(history_df.withColumns(merged_cols))


def _aggregate_profiles(
    rows: DataFrame, keys: list[str], of_profiles: bool = False
) -> DataFrame:
    """Aggregate the measures defined for ``keys`` over transactions or partial profiles."""
    measures = {
        name: m
        for name, m in _account_history_measures().items()
        if list(m.subkeys) == keys[1:]
    }
    aggs = (
        m.fold(name if of_profiles else m.value).alias(name)
        for name, m in measures.items()
    )
    return rows.groupBy(*keys).agg(*aggs)


class FraudModel:
    """A model persisted in an output folder. A single-row table tracks the current version."""

    def __init__(self, outputs: Outputs):
        self._current = outputs.table("fraud_model")
        self._folder = f"{outputs.folder}/fraud_models"
        self._loaded: LogisticRegressionModel | None = None
        # Feature hashing gives a channel unseen in training a neutral weight instead of an error.
        self._hasher = FeatureHasher(
            numFeatures=_NUM_HASHED_FEATURES,
            inputCols=["channel", *_FEATURES],
            outputCol="features",
        )

    def exists(self) -> bool:
        return self._current.exists()

    def train(self, features_df: DataFrame) -> None:
        """Fit the model on the labelled rows and save it. Training uses no randomness.

        Rounded features have a limited number of combinations, so identical examples are aggregated
        into one weighted row. This keeps the optimiser's iteration cost from growing with the data.
        """
        spark = features_df.sparkSession
        # Add one featureless example per class so the fit is defined even on data with no fraud.
        prior_df = spark.sql("SELECT explode(array(false, true)) AS fraud_flag")
        training_df = (
            features_df.where("fraud_flag IS NOT NULL")
            .unionByName(prior_df, allowMissingColumns=True)
            .groupBy("channel", *_FEATURES, expr("double(fraud_flag) AS label"))
            .count()
        )
        estimator = LogisticRegression(
            regParam=1e-4, maxIter=50, tol=1e-5, weightCol="count"
        )
        model = estimator.fit(self._hasher.transform(materialize(training_df)))
        version = f"model-{uuid4().hex}"
        model.save(f"{self._folder}/{version}")
        self._current.replace(
            spark.sql("SELECT :version AS version", {"version": version})
        )
        self._loaded = None

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``score``, the fraud probability predicted by the saved model."""
        if self._loaded is None:
            version = self._current.read().first().version
            self._loaded = LogisticRegressionModel.load(f"{self._folder}/{version}")
        scored_df = self._loaded.transform(self._hasher.transform(features_df))
        return scored_df.select(
            *features_df.columns, vector_to_array("probability")[1].alias("score")
        )


@scratch_scope()
def train_and_score(
    clean: DataFrame, outputs: Outputs, scored_from: date = SCORING_START_DATE
) -> DataFrame:
    """Train on rows before ``scored_from``, score the rest, and save the scores and metrics."""
    features_df = materialize(features_over_time(clean))
    is_holdout = to_date("timestamp") >= lit(scored_from)
    model = FraudModel(outputs)
    model.train(features_df.where(~is_holdout))
    scored_df = model.score(features_df.where(is_holdout)).select(
        "transaction_id", "fraud_flag", "score"
    )
    saved_scores_df = outputs.table("fraud_scores").replace(scored_df)
    outputs.table("fraud_score_quality").replace(evaluate_scores(saved_scores_df))
    return saved_scores_df


@job
def fraud_score_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a fraud model on labels through June 2024 and score all later transactions."""
    return train_and_score(read_clean_rows(spark, data_dir), Outputs(spark, output_dir))

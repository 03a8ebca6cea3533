"""Evaluation metrics for fraud scores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions import measures
from tallyhouse.operators.timeline import Timeline, total


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return one row with the count, fraud rate, mean score and ROC AUC of the labelled ``scores``.

    The AUC is exact, computed from a running total over the distinct scores. Ties count as 0.5.
    """
    counts_by_score = (
        scores.where("fraud_flag IS NOT NULL")
        .groupBy("score")
        .agg(measures.frauds(), expr("count_if(NOT fraud_flag) AS others"))
    )
    concordant_pairs = "sum(frauds * (coalesce(others_below, 0) + others / 2))"
    return (
        Timeline(counts_by_score, [], ["score"])
        .before(others_below=total("others"))
        .rows()
        .selectExpr(
            "sum(frauds + others) AS labelled",
            "sum(frauds) / sum(frauds + others) AS fraud_rate",
            "sum(score * (frauds + others)) / sum(frauds + others) AS mean_score",
            f"try_divide({concordant_pairs}, double(sum(frauds)) * sum(others)) AS roc_area",
        )
    )

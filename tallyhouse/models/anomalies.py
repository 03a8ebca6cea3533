"""Unsupervised anomaly scoring of each transaction relative to its own account.

Every score component is a log-likelihood ratio, so the components can be summed and the largest
one is reported as the main reason.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, isnotnull, lit, when

from tallyhouse.functions.money import LOG_AMOUNT
from tallyhouse.jobs import job
from tallyhouse.operators.timeline import Timeline, count, total
from tallyhouse.plans.datasets import read_clean_rows

# Categorical features of account behaviour. A null feature does not contribute to the score.
_BEHAVIOUR_FEATURES = {
    "time": "tx_hour DIV 6",
    "place": "IF(location_state IN ('UNKNOWN', ''), NULL, xxhash64(location_state))",
    "device": "IF(device_id != 'UNKNOWN', xxhash64(device_id), NULL)",
    "merchant": "IF(merchant_name != 'UNKNOWN', xxhash64(merchant_name), NULL)",
}


def anomaly_scores(clean: DataFrame) -> DataFrame:
    """Compute each transaction's ``anomaly_score``, its five components and the ``main_reason``.

    A transaction with a null account, or the only one on its account, scores 0 with a null reason.
    """
    features = clean.selectExpr(
        "transaction_id",
        "account_id",
        "source_row",
        f"{LOG_AMOUNT} AS size",
        *(f"{expr} AS {feature}" for feature, expr in _BEHAVIOUR_FEATURES.items()),
    )
    with_account_stats = (
        Timeline(features, ["account_id"], ["source_row"])
        .overall(
            **{
                f"{feature}_uses": count().per(feature)
                for feature in _BEHAVIOUR_FEATURES
            }
        )
        .then()
        .overall(n=count(), sizes=total("size"), squares=total(F.expr("size * size")))
        .overall(
            **{
                f"{feature}_rows": total(F.expr(f"nvl2({feature}, 1, NULL)"))
                for feature in _BEHAVIOUR_FEATURES
            }
        )
        .overall(
            **{
                f"{feature}_sum": total(_log_frequency(feature))
                for feature in _BEHAVIOUR_FEATURES
            }
        )
        .rows()
    )
    components = {
        "amount": _amount_anomaly_score(),
        **{name: _behaviour_anomaly_score(name) for name in _BEHAVIOUR_FEATURES},
    }
    has_account = isnotnull("account_id")
    component_cols = (
        greatest(when(has_account, F.round(score, 6)), lit(0.0)).alias(
            f"{name}_surprise"
        )
        for name, score in components.items()
    )
    score_structs = ", ".join(
        f"struct({name}_surprise AS size, '{name}' AS part)" for name in components
    )
    return (
        with_account_stats.select("transaction_id", "account_id", *component_cols)
        .selectExpr(
            "*",
            f"{' + '.join(f'{name}_surprise' for name in components)} AS anomaly_score",
        )
        .selectExpr(
            "*",
            f"IF(anomaly_score > 0, greatest({score_structs}).part, NULL) AS main_reason",
        )
    )


def _log_frequency(feature: str) -> Column:
    """Return ``ln(k + 0.5)``, where ``k`` counts the account's other rows with the same value."""
    return F.expr(f"nvl2({feature}, ln({feature}_uses - 0.5), NULL)")


def _behaviour_anomaly_score(feature: str) -> Column:
    """Return the account's mean log frequency for the feature minus that of the row's value.

    A new merchant is therefore not anomalous for an account that never repeats merchants.
    """
    return F.expr(f"{feature}_sum / {feature}_rows") - _log_frequency(feature)


def _amount_anomaly_score() -> Column:
    """Score the log amount against the account's other rows (Student's t, 4 degrees of freedom)."""
    leave_one_out_mean = "try_divide(sizes - size, n - 1)"
    # Two pseudo-observations at distance 1 regularise the variance of accounts with few rows.
    variance = (
        f"(squares - size * size - (n - 1) * pow({leave_one_out_mean}, 2) + 2) / n"
    )
    return F.expr(
        f"2.5 * log1p(pow(size - {leave_one_out_mean}, 2) / (4 * {variance}))"
    )


@job
def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction for anomalies in amount, time, location, device and merchant."""
    return anomaly_scores(read_clean_rows(spark, data_dir))

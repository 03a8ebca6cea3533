"""Backtesting of the fraud alert rules against the fraud labels in the source data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from tallyhouse.analytics.fraud import (
    find_rapid_state_changes,
    find_amount_outliers,
    with_device_age,
)
from tallyhouse.analytics.velocity import (
    HOT_ACCOUNT_THRESHOLD,
    compute_rolling_activity,
)
from tallyhouse.functions import measures
from tallyhouse.functions.money import as_money, money_total
from tallyhouse.functions.times import month_start
from tallyhouse.jobs import job
from tallyhouse.operators.constraints import satisfies_row_constraints
from tallyhouse.operators.histories import Histories
from tallyhouse.operators.timeline import TIME_ORDER
from tallyhouse.plans.datasets import read_clean_rows
from tallyhouse.scratch import materialize_result
from tallyhouse.session import run_concurrently

_RULE_INPUT_COLUMNS = (
    "transaction_id",
    "account_id",
    "amount_ngn",
    "transaction_type",
    "channel",
    "location_state",
    "device_id",
    "fraud_flag",
    *TIME_ORDER,
)


def backtest_rules(clean_df: DataFrame, hourly_limit: int = 5) -> DataFrame:
    """Count monthly true positives, false positives and false negatives for each rule.

    The ``any`` rule combines all the others. The location and device rules run on all clean rows,
    as in their standalone jobs, but only rows that satisfy the warehouse constraints are counted,
    and months without such rows are omitted. All rules share one materialized input and one
    hot-account detection pass.
    """
    histories = Histories.save(
        clean_df.select(
            *_RULE_INPUT_COLUMNS,
            month_start().alias("month"),
            satisfies_row_constraints().alias("fits"),
        ),
        ["account_id"],
        TIME_ORDER,
        HOT_ACCOUNT_THRESHOLD,
    )
    facts = histories.where("fits").with_column("amount_ngn", as_money("amount_ngn"))
    rules = {
        "velocity": lambda: compute_rolling_activity(facts).where(
            col("n_1h") >= hourly_limit
        ),
        "state_change": lambda: find_rapid_state_changes(histories),
        "amount": lambda: find_amount_outliers(facts),
        "new_device": lambda: with_device_age(histories).where("device_age = 'new'"),
    }
    rule_results = run_concurrently(clean_df.sparkSession, rules.values())
    alert_dfs = (
        flagged_df.select("transaction_id", lit(name).alias("rule"))
        for name, flagged_df in zip(rules, rule_results, strict=True)
    )
    fired_rules = expr("sort_array(collect_set(rule)) AS fired")
    fired_rules_df = (
        reduce(DataFrame.union, alert_dfs).groupBy("transaction_id").agg(fired_rules)
    )
    outcomes_df = (
        facts.rows.join(fired_rules_df, "transaction_id", "left")
        .groupBy("month", "fraud_flag", expr("coalesce(fired, array()) AS fired"))
        .agg(measures.row_count(), money_total("amount_ngn").alias("total_ngn"))
    )
    return _aggregate_rule_metrics(outcomes_df, [*rules, "any"])


def _aggregate_rule_metrics(outcomes_df: DataFrame, rule_names: list[str]) -> DataFrame:
    conditions = {
        "alerts": "alerted",
        "caught": "alerted AND fraud_flag",
        "false_alarms": "alerted AND NOT fraud_flag",
        "missed": "fraud_flag AND NOT alerted",
        "caught_alone": "alerted AND fraud_flag AND size(fired) = 1",
    }
    is_alerted = expr("IF(rule = 'any', size(fired) > 0, array_contains(fired, rule))")
    return (
        outcomes_df.withColumn("rule", explode(lit(rule_names)))
        .withColumn("alerted", is_alerted)
        .groupBy("rule", "month")
        .agg(
            *(
                expr(f"sum(IF({condition}, n, 0)) AS {name}")
                for name, condition in conditions.items()
            ),
            money_total(expr(f"IF({conditions['caught']}, total_ngn, NULL)")).alias(
                "caught_ngn"
            ),
        )
        .selectExpr(
            "*",
            "try_divide(caught, caught + false_alarms) AS alert_precision",
            "try_divide(caught, caught + missed) AS alert_recall",
        )
    )


@job
def fraud_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly precision and recall of each fraud alert rule."""
    return materialize_result(lambda: backtest_rules(read_clean_rows(spark, data_dir)))

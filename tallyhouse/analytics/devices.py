"""Graph analysis of accounts that share devices. High-degree devices are not filtered out."""

import math
from collections.abc import Callable
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, when

from tallyhouse.functions import measures
from tallyhouse.functions.text import is_known
from tallyhouse.jobs import job
from tallyhouse.operators import graphs
from tallyhouse.operators.joins import Lookup, lookup
from tallyhouse.plans.datasets import read_clean_rows
from tallyhouse.scratch import (
    IterationCheckpoints,
    materialize,
    materialize_measured,
    materialize_result,
)

# Chebyshev step sizes for a linear system with eigenvalues between 0.5 and 1. They cut the error to
# about a fifth per iteration, whereas plain fixed-point iteration only halves it.
_STEP_SIZES = [
    1 / (0.75 + 0.25 * math.cos((2 * k + 1) * math.pi / 12)) for k in range(6)
]


class DeviceNetwork:
    """Bipartite graph of accounts (``member``) and devices (``hub``).

    Built in a single pass over the clean transactions.
    """

    def __init__(self, clean: DataFrame):
        device = when(is_known("device_id"), col("device_id"))
        usage_df = materialize(
            clean.where("account_id IS NOT NULL")
            .groupBy(col("account_id").alias("member"), device.alias("hub"))
            .agg(measures.row_count(), measures.frauds())
        )
        self._links = graphs.filter_shared_links(
            usage_df.select("member", "hub").dropna()
        )
        self._accounts = usage_df.groupBy("member").agg(
            *measures.sums("n", "frauds"), count("hub").alias("devices")
        )

    def rings(self) -> DataFrame:
        """Assign each account to a ring, its connected component in the shared-device graph."""
        membership_df = materialize(
            self._accounts.join(
                graphs.connected_components(self._links), "member", "left"
            ).selectExpr(
                "member AS account_id", "coalesce(component, member) AS ring", "frauds"
            )
        )
        rings_df = membership_df.groupBy("ring").agg(
            expr("min(account_id) AS ring_id"),
            expr("count(*) AS ring_accounts"),
            expr("sum(frauds) AS ring_frauds"),
        )
        return lookup(membership_df, rings_df, ["ring"], spread_by="account_id").drop(
            "ring", "frauds"
        )

    def distances_to_fraud(self) -> DataFrame:
        """Return each account's nearest account with fraud and hop count (null if unreachable)."""
        distances_df = graphs.find_nearest_sources(
            self._links, self._accounts.where("frauds > 0")
        )
        return self._accounts.join(distances_df, "member", "left").selectExpr(
            "member AS account_id", "hops", "source AS nearest_source"
        )

    def risks(self, tolerance: float = 5e-4) -> DataFrame:
        """Score each account as the average of its smoothed fraud rate and its mean device risk.

        A device's risk is the mean risk of its accounts. Relative error is within ``tolerance``.
        """
        rates_df = self._accounts.selectExpr(
            "member", "devices", "(frauds + 1) / (n + 100) AS own_rate"
        )
        risks_df = self._settle(rates_df, tolerance).select("member", "risk")
        return rates_df.join(risks_df, "member", "left").selectExpr(
            "member AS account_id", "own_rate", "coalesce(risk, own_rate) AS risk"
        )

    def _settle(self, rates_df: DataFrame, tolerance: float) -> DataFrame:
        """Iterate risk scores to convergence for accounts that share a device.

        Other accounts are omitted, since their risk equals their own rate.
        """
        links_by_account = Lookup(self._links, ["member"], spread_by="hub")
        links_by_device = Lookup(self._links, ["hub"], spread_by="member")
        # An unshared device has the same risk as its account, so its term is solved in closed form.
        risk_expr = "(own_rate * devices + shared_risk) / (devices + shared) AS risk"
        # Each update at least halves the error, so the last change bounds the remaining error.
        convergence_expr = (
            f"coalesce(max(abs(risk - guess)) <= {tolerance} * min(risk), true)"
        )

        state_df = rates_df.withColumn("guess", col("own_rate"))
        checkpoints = IterationCheckpoints()
        for step_size in cycle(_STEP_SIZES):
            device_groups = links_by_account.join(
                state_df.select("member", "guess")
            ).groupBy("hub")
            shared_risk_df = (
                links_by_device.join(
                    device_groups.agg(avg("guess").alias("device_risk"))
                )
                .groupBy("member")
                .agg(
                    expr("sum(device_risk) AS shared_risk"), expr("count(*) AS shared")
                )
            )
            updated_df = state_df.join(shared_risk_df, "member").selectExpr(
                *rates_df.columns, "guess", risk_expr
            )
            with checkpoints.another():
                state_df, converged = materialize_measured(updated_df, convergence_expr)
            if converged:
                return state_df
            state_df = state_df.withColumn(
                "guess", expr(f"guess + {step_size}D * (risk - guess)")
            )


@job
def device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are connected through shared devices into rings."""
    return _run_network_analysis(spark, data_dir, DeviceNetwork.rings)


@job
def fraud_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-device hops from each account to the nearest account with known fraud."""
    return _run_network_analysis(spark, data_dir, DeviceNetwork.distances_to_fraud)


@job
def fraud_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate fraud risk between accounts through shared devices until convergence."""
    return _run_network_analysis(spark, data_dir, DeviceNetwork.risks)


def _run_network_analysis(
    spark: SparkSession,
    data_dir: str,
    analysis_fn: Callable[[DeviceNetwork], DataFrame],
) -> DataFrame:
    """Run an analysis on the device network for ``data_dir``, keeping only the result on disk."""
    return materialize_result(
        lambda: analysis_fn(DeviceNetwork(read_clean_rows(spark, data_dir)))
    )

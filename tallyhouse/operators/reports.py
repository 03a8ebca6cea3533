"""The eight standard reports.

Each is built in two steps. ``aggregate_report_metrics`` reduces transactions to additive counts
and sums, and ``format_reports`` turns those aggregates into rounded, ranked rows. The batch suite
aggregates all eight in one pass; the stream merges each batch's aggregates into the saved ones.
Transactions are included regardless of status.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number, try_divide

from tallyhouse.functions import measures
from tallyhouse.functions.money import round_half_even
from tallyhouse.operators.ranking import top_per_key

TOP_N = 10
AGGREGATE_KEY = ("report", "label")


@dataclass(frozen=True)
class Report:
    """Definition of a report that groups by ``column`` and outputs the metrics in ``figures``.

    Rows are ordered by ``rank_by`` descending, then by group. A ``top_only`` report keeps the
    first ``TOP_N`` rows.
    """

    name: str
    column: str | None
    figures: tuple[str, ...]
    rank_by: str | None = None
    top_only: bool = False


SUMMARY = Report("report_summary", None, ("n", "period_start", "period_end"))
TYPE_MIX = Report("report_type_mix", "transaction_type", ("n", "total_ngn", "mean_ngn"))
STATUS_MIX = Report("report_status_mix", "status", ("n",), "n")
CHANNEL_MIX = Report("report_channel_mix", "channel", ("n",), "n")
FRAUD_BY_CHANNEL = Report(
    "report_fraud_by_channel", "channel", ("fraud_rate",), "unrounded_rate"
)
TOP_FRAUD_STATES = Report(
    "report_top_fraud_states",
    "location_state",
    ("fraud_rate",),
    "fraud_rate",
    top_only=True,
)
TOP_MERCHANTS = Report(
    "report_top_merchants", "merchant_name", ("n",), "n", top_only=True
)
BALANCE_INTEGRITY = Report(
    "report_balance_integrity", "balance_integrity_ok", ("n",), "n"
)

REPORT_SUITE = (
    SUMMARY,
    TYPE_MIX,
    STATUS_MIX,
    CHANNEL_MIX,
    FRAUD_BY_CHANNEL,
    TOP_FRAUD_STATES,
    TOP_MERCHANTS,
    BALANCE_INTEGRITY,
)
_GROUP_COLUMNS = tuple(
    dict.fromkeys(report.column for report in REPORT_SUITE if report.column)
)
INPUT_COLUMNS = ("timestamp", "amount_ngn", "fraud_flag", *_GROUP_COLUMNS)
_METRIC_COLUMNS = (
    "n",
    "total_ngn",
    "mean_ngn",
    "fraud_rate",
    "period_start",
    "period_end",
)


def build_all_reports(clean_df: DataFrame) -> DataFrame:
    """Build all eight reports in one pass over ``clean_df``, in the ``format_reports`` layout."""
    return format_reports(aggregate_report_metrics(clean_df))


def build_summary(clean_df: DataFrame) -> DataFrame:
    return clean_df.selectExpr(
        "count(*) AS n_rows",
        "min(timestamp) AS period_start",
        "max(timestamp) AS period_end",
    )


def build_grouped_report(clean_df: DataFrame, report: Report) -> DataFrame:
    """Build a single report, preserving the name and type of its grouping column."""
    aggregates_df = _explode_by_report(
        clean_df.groupBy(report.column).agg(*_additive_metrics()), [report]
    )
    return _rank_report_rows(aggregates_df, [report]).select(
        report.column, *report.figures, "position"
    )


def aggregate_report_metrics(clean_df: DataFrame) -> DataFrame:
    """Compute additive metrics per report and group; ``label`` is the group value as a string."""
    # Low-cardinality columns share a grouping set, so each row is aggregated twice, not eight times.
    low_cardinality_cols = [
        column for column in _GROUP_COLUMNS if column != TOP_MERCHANTS.column
    ]
    grouped = clean_df.groupingSets(
        [low_cardinality_cols, [TOP_MERCHANTS.column]], *_GROUP_COLUMNS
    )
    return add_up(_explode_by_report(grouped.agg(*_additive_metrics()), REPORT_SUITE))


def add_up(tallies: DataFrame) -> DataFrame:
    """Merge partial aggregates computed from disjoint sets of transactions."""
    sums = measures.sums("n", "total_ngn", "frauds", "labelled", "amounts")
    period_bounds = expr("min(period_start) AS period_start"), expr(
        "max(period_end) AS period_end"
    )
    return tallies.groupBy(*AGGREGATE_KEY).agg(*sums, *period_bounds)


def format_reports(tallies: DataFrame) -> DataFrame:
    """Return one row per report and position. Metrics that a report doesn't include are null."""
    # Ensure the summary has a row even for empty input. This fallback ranks after any real row.
    fallback_summary_df = tallies.sparkSession.sql(
        f"SELECT '{SUMMARY.name}' AS report, 0L AS n"
    )
    ranked_df = _rank_report_rows(
        tallies.unionByName(fallback_summary_df, allowMissingColumns=True), REPORT_SUITE
    )
    metric_exprs = (
        f"IF({_build_report_filter([r for r in REPORT_SUITE if name in r.figures])}, {name}, NULL) AS {name}"
        for name in _METRIC_COLUMNS
    )
    return ranked_df.where(f"report != '{SUMMARY.name}' OR position = 1").selectExpr(
        "report", "position", "label", *metric_exprs
    )


def _additive_metrics() -> list[Column]:
    return [
        measures.row_count(),
        measures.total_amount(),
        measures.frauds(),
        measures.labelled(),
        expr("count(nanvl(amount_ngn, NULL)) AS amounts"),
        expr("min(timestamp) AS period_start"),
        expr("max(timestamp) AS period_end"),
    ]


def _explode_by_report(
    aggregates_df: DataFrame, reports: Sequence[Report]
) -> DataFrame:
    """Emit each aggregate row once per report whose grouping column is non-null in that row."""
    stack_args = ", ".join(
        f"'{r.name}', CAST({r.column or 'NULL'} AS STRING)" for r in reports
    )
    exploded_df = aggregates_df.selectExpr(
        "*", f"stack({len(reports)}, {stack_args}) AS (report, label)"
    )
    if SUMMARY not in reports:
        return exploded_df.where("label IS NOT NULL")
    # Every clean row has a status, so aggregates with a non-null status cover each row exactly once.
    return exploded_df.where(
        f"IF(report = '{SUMMARY.name}', status, label) IS NOT NULL"
    )


def _rank_report_rows(tallies: DataFrame, reports: Sequence[Report]) -> DataFrame:
    fraud_rate = try_divide("frauds", "labelled")
    # Remove floating-point summation error, which would otherwise decide how a half cent rounds.
    total_amount = F.round("total_ngn", 6)
    metrics_df = tallies.withColumns(
        {
            "n": expr(f"IF(report = '{TYPE_MIX.name}', amounts, n)"),
            "total_ngn": round_half_even(total_amount, 2),
            "mean_ngn": round_half_even(try_divide(total_amount, "amounts"), 2),
            "unrounded_rate": fraud_rate,
            "fraud_rate": round_half_even(fraud_rate, 4),
        }
    )
    order = [_rank_value(reports).desc_nulls_last(), "label", desc("n")]
    top_n_reports = [report for report in reports if report.top_only]
    if top_n_reports:
        # Drop the long tail of merchants before each report is shuffled to a single task. Rows of
        # the other reports each get their own window partition, so they are always kept.
        row_partition_key = expr(
            f"IF({_build_report_filter(top_n_reports)}, NULL, label)"
        )
        partition_keys = (
            ["report"]
            if len(top_n_reports) == len(reports)
            else ["report", row_partition_key]
        )
        metrics_df = top_per_key(metrics_df, partition_keys, order, TOP_N, "position")
    position = row_number().over(Window.partitionBy("report").orderBy(*order))
    return metrics_df.withColumn("position", position)


def _rank_value(reports: Sequence[Report]) -> Column:
    cases = " ".join(
        f"WHEN '{r.name}' THEN CAST({r.rank_by or 0} AS DOUBLE)" for r in reports
    )
    return expr(f"CASE report {cases} END")


def _build_report_filter(reports: Sequence[Report]) -> str:
    return f"report IN ({', '.join(repr(report.name) for report in reports)})"

from decimal import Decimal
from unittest.mock import patch
from uuid import uuid4

import pytest

from tallyhouse.operators import constraints, star
from tallyhouse.operators.cleaning import clean
from tallyhouse.plans.datasets import read_clean_rows
from tallyhouse.plans.loading import (
    load_all_or_nothing,
    load_database,
    load_reconciliation,
    load_warehouse,
    refresh_catalog,
    build_verification_report,
)
from tallyhouse.schemas import ACCOUNTS, CUSTOMERS, FACTS, MERCHANTS, WAREHOUSE_TABLES
from tallyhouse.session import temporary_settings
from tallyhouse.sources.catalog import CatalogDatabase
from tallyhouse.sources.database import Connection, Database, create_table_sql
from tests.compare import assert_same_rows, column, run_named_statement
from tests.faults import Stop, stopping_before
from tests.reads import noting_reads
from tests.rows import NAN, raw, raw_rows, write_tables


def build_dimension(df, dimension):
    return star.build_dimension_rows(
        star.sightings(df, [dimension])[dimension], dimension
    )


def test_surrogate_keys_follow_first_seen_order_and_include_null(spark):
    df = clean(raw(spark, *({"merchant_name": name} for name in ("B", None, "A", "B"))))
    assert column(build_dimension(df, MERCHANTS), "merchant_name", "merchant_id") == [
        "B",
        None,
        "A",
    ]


def test_account_is_assigned_to_first_customer_in_input_order(spark):
    df = clean(raw(spark, {"customer_id": "C2"}, {"timestamp": "2020-01-01 00:00:00"}))
    assert_same_rows(build_dimension(df, ACCOUNTS), [("A1", "C2")])
    assert_same_rows(build_dimension(df, CUSTOMERS), [("C1",), ("C2",)])


def test_money_rounds_decimal_value_half_away_from_zero(spark):
    balances = (1.005, -1.005, 0.004, NAN, 999999999999.994)
    df = star.with_warehouse_types(
        clean(raw(spark, *({"balance_after_ngn": b} for b in balances)))
    )
    expected = [
        Decimal("1.01"),
        Decimal("-1.01"),
        Decimal(0),
        None,
        Decimal("999999999999.99"),
    ]
    assert column(df, "balance_after_ngn") == expected


def test_quarantined_row_lists_all_violated_rules(spark):
    invalid_row = {
        "customer_id": None,
        "channel": "x" * 11,
        "amount_ngn": 999999999999.995,
    }
    boundary_row = {
        "channel": "\U0001f4b3" * 10,
        "balance_after_ngn": NAN,
        "device_id": None,
    }
    rejected_df = constraints.filter_unloadable(
        clean(raw(spark, invalid_row, boundary_row))
    )
    assert column(rejected_df, "broken_rules") == [
        "length:channel,null:customer_id,range:amount_ngn"
    ]


def test_duplicate_key_fails_load_without_changing_tables(spark, outputs):
    warehouse = outputs.warehouse()
    df = clean(raw(spark, {}))
    with pytest.raises(
        constraints.IntegrityError, match="fact_transactions breaks primary_key"
    ):
        load_warehouse(df.union(df), warehouse)
    assert not any(warehouse[table].exists() for table in WAREHOUSE_TABLES)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("empty", [False, True])
def test_load_detects_hot_keys_without_extra_scan(
    spark, outputs, awkward_dir, tmp_path, empty
):
    data_dir = write_tables(tmp_path) if empty else awkward_dir
    df = outputs.table("clean").replace(read_clean_rows(spark, data_dir))
    with noting_reads() as reads:
        load_warehouse(df, outputs.warehouse())
    for table, saved_df in outputs.warehouse().read().items():
        assert_same_rows(saved_df, run_named_statement(table.name, data_dir))
    # One scan each for the quarantine, the dimensions and the facts.
    assert [name for name, _ in reads].count("clean") == 3


def test_strict_load_is_all_or_nothing(spark, outputs):
    def run_load(*overrides):
        result_df = load_all_or_nothing(
            clean(raw(spark, *overrides)), outputs.warehouse()
        )
        return result_df.select("loaded", "fact_rows").distinct()

    assert_same_rows(run_load({}, {}), [(True, 2)])
    assert_same_rows(run_load({}, {}, {}, {"account_id": None}), [(False, 2)])


def test_rerun_recovers_load_interrupted_before_facts(spark, outputs):
    warehouse = outputs.warehouse()
    load_warehouse(clean(raw(spark, {"account_id": "old"})), warehouse)
    df = clean(raw(spark, {}, {"merchant_name": None}))

    def get_fact_metrics():
        return (
            build_verification_report(warehouse.read())
            .where(f"tbl = '{FACTS.name}'")
            .drop("tbl")
        )

    with pytest.raises(Stop), stopping_before(FACTS.name):
        load_warehouse(df, warehouse)
    assert_same_rows(get_fact_metrics(), [(1, 1, 1, Decimal(100))])
    load_warehouse(df, warehouse)
    assert_same_rows(get_fact_metrics(), [(2, 2, 0, Decimal(200))])


def test_catalog_refresh_drops_only_dependent_views(spark, outputs, tmp_path):
    bank_db = f"bank_{uuid4().hex}"
    team_db = f"team_{uuid4().hex}"
    for name in (bank_db, team_db):
        spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/{name}'")
    spark.range(3).write.saveAsTable(f"{team_db}.dim_account")

    def refresh(*overrides, database=bank_db):
        df = clean(raw(spark, *overrides))
        return refresh_catalog(
            df, outputs.warehouse(), CatalogDatabase(spark, database)
        )

    assert refresh({})
    views = {
        f"{bank_db}.direct": f"SELECT * FROM {bank_db}.fact_transactions",
        f"{team_db}.indirect": f"SELECT * FROM {bank_db}.direct AS d",
        f"{team_db}.nested": f"SELECT (SELECT count(*) FROM {bank_db}.DIM_ACCOUNT) AS n",
        f"{bank_db}.unrelated": f"SELECT * FROM {team_db}.dim_account",
    }
    for view, query in views.items():
        spark.sql(f"CREATE VIEW {view} AS {query}")
    assert not refresh({}, {"account_id": None})
    assert [spark.table(view).count() for view in views] == [1, 1, 1, 3]
    assert refresh({}, {})
    assert list(filter(spark.catalog.tableExists, views)) == [f"{bank_db}.unrelated"]
    assert spark.table(f"{bank_db}.fact_transactions").count() == 2
    with pytest.raises(ValueError, match="not an external table"):
        refresh({}, database=team_db)


def test_reloaded_database_matches_file_warehouse(spark, outputs):
    edge_cases = [
        {"account_id": "A1 ", "device_id": None},
        {"location_lga": ""},
        {"location_lga": None},
    ]
    edge_cases += [
        {"merchant_name": " Café ", "timestamp": "2024-03-10 02:30:00.000001"}
    ]
    df = clean(raw(spark, *edge_cases))
    database = Database(
        spark, Connection(f"jdbc:derby:memory:{uuid4().hex};create=true")
    )
    load_database(clean(raw(spark, {"transaction_id": "earlier"})), database)
    assert_same_rows(
        load_database(df, database), load_warehouse(df, outputs.warehouse())
    )
    for table, saved_df in outputs.warehouse().read().items():
        assert_same_rows(database.read(table), saved_df)


def test_database_with_keys_enforces_constraints_and_reads_balanced_partitions(spark):
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    database = Database(spark, Connection(url, max_writers=4, keys=True))
    ids = [f"O'{index}x" for index in range(39)]
    load_database(
        clean(raw(spark, *({"transaction_id": txn_id} for txn_id in ids))), database
    )
    facts_df = spark.read.jdbc(url, FACTS.name, predicates=database.key_ranges(FACTS))
    counts_df = (
        facts_df.selectExpr("spark_partition_id() AS part").groupBy("part").count()
    )
    assert column(counts_df, "count", "part") == [10, 10, 10, 9]
    assert column(database.read(FACTS), FACTS.key, FACTS.key) == sorted(ids)
    with pytest.raises(Exception, match="foreign key constraint"):
        database.append(
            ACCOUNTS, spark.sql("SELECT 'A9' AS account_id, 'nobody' AS customer_id")
        )


@pytest.mark.parametrize(("cascade", "ending"), [(False, ""), (True, " CASCADE")])
def test_drop_table_cascades_only_when_configured(spark, cascade, ending):
    with patch.object(Database, "_connect") as connect:
        Database(
            spark, Connection("jdbc:postgresql:bank", cascade=cascade)
        ).recreate_tables()
    connect().createStatement().executeUpdate.assert_any_call(
        f"DROP TABLE {FACTS.name}{ending}"
    )


def test_load_triggered_by_reconciliation_writes_quarantine(spark, outputs, tmp_path):
    data_dir = write_tables(
        tmp_path, raw_transactions=raw_rows({}, {"customer_id": None})
    )
    load_reconciliation(spark, data_dir, outputs.folder)
    assert column(outputs.warehouse().load_quarantine.read(), "transaction_id") == [
        "T1"
    ]


def test_create_table_sql_includes_constraints():
    assert create_table_sql(ACCOUNTS) == (
        'CREATE TABLE dim_account ("account_id" VARCHAR(30), "customer_id" VARCHAR(30), '
        'PRIMARY KEY ("account_id"), '
        'FOREIGN KEY ("customer_id") REFERENCES dim_customer ("customer_id"))'
    )
    assert 'UNIQUE ("merchant_name", "merchant_category_code")' in create_table_sql(
        MERCHANTS
    )


def test_connection_reads_session_config_and_hides_password_in_repr(spark):
    assert Connection.from_session(spark) is None
    # The URL and password are dummy test values.
    settings = {
        "url": "jdbc:postgresql://db.invalid/bank",
        "password": "made-up",
        "maxWriters": "2",
        "cascade": "true",
    }
    with temporary_settings(
        spark, {f"spark.tallyhouse.jdbc.{k}": v for k, v in settings.items()}
    ):
        connection = Connection.from_session(spark)
    assert connection == Connection(
        settings["url"], {"password": "made-up"}, 2, cascade=True
    )
    assert "made-up" not in repr(connection)

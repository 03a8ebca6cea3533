"""Schemas of the input files and warehouse tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(14, 2)
MONEY_TOTAL = DecimalType(24, 2)


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_SOURCE_FIELDS = {
    "transaction_id": TEXT,
    "account_id": TEXT,
    "customer_id": TEXT,
    "timestamp": TEXT,
    "amount_ngn": DOUBLE,
    "balance_before_ngn": DOUBLE,
    "balance_after_ngn": DOUBLE,
    "transaction_type": TEXT,
    "channel": TEXT,
    "status": TEXT,
    "merchant_name": TEXT,
    "merchant_category_code": TEXT,
    "location_lga": TEXT,
    "location_state": TEXT,
    "device_id": TEXT,
    "fraud_flag": BOOLEAN,
}

SOURCE = _struct(**_SOURCE_FIELDS)
RAW = _struct(source_row=BIGINT, **_SOURCE_FIELDS)
FEED = _struct(feed_row=BIGINT, received_at=TIMESTAMP, **_SOURCE_FIELDS, narration=TEXT)
EXPORT_LINES = _struct(line_id=BIGINT, file_name=TEXT, line=TEXT)

MONEY_COLUMNS = ("amount_ngn", "balance_before_ngn", "balance_after_ngn")
CATEGORY_COLUMNS = ("transaction_type", "channel", "status", "location_state")
# Text columns that may still be null after cleaning and constraint validation.
NULLABLE_TEXT_COLUMNS = ("merchant_name", "location_lga", "device_id")

# Maximum length, in code points, of each warehouse text column.
TEXT_LIMITS = {
    "transaction_id": 50,
    "account_id": 30,
    "customer_id": 30,
    "transaction_type": 10,
    "channel": 10,
    "status": 10,
    "merchant_name": 100,
    "merchant_category_code": 10,
    "location_lga": 50,
    "location_state": 50,
    "device_id": 50,
}


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A warehouse table definition. The first column is the primary key.

    ``stored_as`` is the table's file name in an export of an existing warehouse, ``pair`` is the
    natural key behind a surrogate key, and ``parents`` are the tables that this one references by
    foreign key.
    """

    name: str
    stored_as: str
    schema: StructType
    pair: tuple[str, ...] = ()
    parents: tuple["TableSpec", ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]


CUSTOMERS = TableSpec("dim_customer", "stored_customers", _struct(customer_id=TEXT))
ACCOUNTS = TableSpec(
    "dim_account",
    "stored_accounts",
    _struct(account_id=TEXT, customer_id=TEXT),
    parents=(CUSTOMERS,),
)
MERCHANTS = TableSpec(
    "dim_merchant",
    "stored_merchants",
    _struct(merchant_id=BIGINT, merchant_name=TEXT, merchant_category_code=TEXT),
    pair=("merchant_name", "merchant_category_code"),
)
LOCATIONS = TableSpec(
    "dim_location",
    "stored_locations",
    _struct(location_id=BIGINT, location_lga=TEXT, location_state=TEXT),
    pair=("location_lga", "location_state"),
)
FACTS = TableSpec(
    "fact_transactions",
    "stored_facts",
    _struct(
        transaction_id=TEXT,
        account_id=TEXT,
        merchant_id=BIGINT,
        location_id=BIGINT,
        timestamp=TIMESTAMP,
        transaction_date=DATE,
        amount_ngn=MONEY,
        balance_before_ngn=MONEY,
        balance_after_ngn=MONEY,
        transaction_type=TEXT,
        channel=TEXT,
        status=TEXT,
        device_id=TEXT,
        fraud_flag=BOOLEAN,
        tx_year=INT,
        tx_quarter=INT,
        tx_month=INT,
        tx_hour=INT,
        day_of_week=INT,
        is_weekend=BOOLEAN,
        balance_integrity_ok=BOOLEAN,
    ),
    parents=(ACCOUNTS, MERCHANTS, LOCATIONS),
)

# In load order: every table comes after its parents.
DIMENSIONS = (CUSTOMERS, ACCOUNTS, MERCHANTS, LOCATIONS)
WAREHOUSE_TABLES = (*DIMENSIONS, FACTS)

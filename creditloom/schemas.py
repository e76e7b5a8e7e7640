"""Schemas for the source extracts and every layer built from them."""

from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from creditloom import policy

TEXT = StringType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def get_column_types(schema: StructType) -> dict[str, DataType]:
    """Map column names to data types. The inverse of :func:`make_schema`, used to derive one schema from another."""
    return {field.name: field.dataType for field in schema}


@dataclass(frozen=True)
class Source:
    """An upstream feed: its name in reports, its extract's table name and its required schema."""

    name: str
    table: str
    schema: StructType


LOAN_AMOUNT_COLUMNS = ("loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance")
CLICK_MEASURES = tuple(f"fe_{number}" for number in range(1, 21))
PII_COLUMNS = ("name", "ssn")

# The financial extract delivers every value as a string; these are the types after cleaning.
_FINANCIAL_TYPES = {
    "annual_income": FLOAT,
    "monthly_inhand_salary": FLOAT,
    "num_bank_accounts": INT,
    "num_credit_card": INT,
    "interest_rate": INT,
    "num_of_loan": INT,
    "type_of_loan": TEXT,
    "delay_from_due_date": INT,
    "num_of_delayed_payment": INT,
    "changed_credit_limit": FLOAT,
    "num_credit_inquiries": INT,
    "credit_mix": TEXT,
    "outstanding_debt": FLOAT,
    "credit_utilization_ratio": FLOAT,
    "credit_history_age": FLOAT,
    "payment_of_min_amount": TEXT,
    "total_emi_per_month": FLOAT,
    "amount_invested_monthly": FLOAT,
    "payment_behaviour": TEXT,
    "monthly_balance": FLOAT,
}
FINANCIAL_NUMERIC_COLUMNS = tuple(
    name
    for name, dtype in _FINANCIAL_TYPES.items()
    if dtype != TEXT and name != "credit_history_age"
)
NUMERIC_TEXT_COLUMNS = ("age", *FINANCIAL_NUMERIC_COLUMNS)


def _make_loan_schema(amount_type: DataType) -> StructType:
    return make_schema(
        loan_id=TEXT,
        customer_id=TEXT,
        loan_start_date=DATE,
        tenure=INT,
        installment_num=INT,
        **dict.fromkeys(LOAN_AMOUNT_COLUMNS, amount_type),
        snapshot_date=DATE,
    )


LOANS = Source("loans", "loan_daily", _make_loan_schema(DOUBLE))
ATTRIBUTES = Source(
    "attributes",
    "customer_attributes",
    make_schema(
        customer_id=TEXT,
        name=TEXT,
        age=TEXT,
        ssn=TEXT,
        occupation=TEXT,
        snapshot_date=DATE,
    ),
)
FINANCIALS = Source(
    "financials",
    "customer_financials",
    make_schema(
        customer_id=TEXT, **dict.fromkeys(_FINANCIAL_TYPES, TEXT), snapshot_date=DATE
    ),
)
CLICKSTREAM = Source(
    "clickstream",
    "clickstream",
    make_schema(
        customer_id=TEXT, **dict.fromkeys(CLICK_MEASURES, INT), snapshot_date=DATE
    ),
)
CORRECTIONS = Source(
    "corrections",
    "loan_corrections",
    make_schema(
        correction_id=LONG,
        received_at=TimestampNTZType(),
        is_deleted=BOOLEAN,
        **get_column_types(LOANS.schema),
    ),
)
DELIVERIES = Source(
    "deliveries",
    "extract_files",
    make_schema(file_id=LONG, feed=TEXT, path=TEXT, content=TEXT),
)

CUSTOMER_SOURCES = (ATTRIBUTES, FINANCIALS, CLICKSTREAM)
MONTHLY_SOURCES = (LOANS, *CUSTOMER_SOURCES)
ALL_SOURCES = (*MONTHLY_SOURCES, CORRECTIONS, DELIVERIES)

TYPED_LOANS_SCHEMA = _make_loan_schema(FLOAT)
SILVER_LOANS_SCHEMA = make_schema(
    **get_column_types(TYPED_LOANS_SCHEMA),
    mob=INT,
    installments_missed=INT,
    first_missed_date=DATE,
    dpd=INT,
)
GOLD_LABELS_SCHEMA = make_schema(
    loan_id=TEXT, customer_id=TEXT, label=INT, label_def=TEXT, snapshot_date=DATE
)

SILVER_FEATURES_SCHEMA = make_schema(
    customer_id=TEXT,
    snapshot_date=DATE,
    age=INT,
    occupation=TEXT,
    **_FINANCIAL_TYPES,
    **dict.fromkeys(CLICK_MEASURES, FLOAT),
    loan_types=ArrayType(TEXT),
    num_loan_types=INT,
)

_ENGINEERED_TYPES = {
    **get_column_types(SILVER_FEATURES_SCHEMA),
    **{
        f"{name}_log": DOUBLE
        for name in (*policy.LOG_COLUMNS, policy.SHIFTED_LOG_COLUMN)
    },
    **dict.fromkeys(policy.RATIOS, DOUBLE),
    "is_employed": INT,
}
GOLD_FEATURES_SCHEMA = make_schema(
    **{
        name: dtype
        for name, dtype in _ENGINEERED_TYPES.items()
        if name not in policy.COLLINEAR_COLUMNS
    }
)
QUARANTINED_FEATURES_SCHEMA = make_schema(
    **get_column_types(GOLD_FEATURES_SCHEMA), failed_checks=ArrayType(TEXT)
)
LABELLED_FEATURES_SCHEMA = make_schema(
    loan_id=TEXT,
    label=INT,
    label_date=DATE,
    decision_date=DATE,
    **get_column_types(GOLD_FEATURES_SCHEMA),
)


def make_bronze_schema(source: Source) -> StructType:
    """Build a source's bronze schema. All columns but ``snapshot_date`` are strings, to preserve the raw values."""
    return make_schema(
        **{
            name: DATE if name == "snapshot_date" else TEXT
            for name in source.schema.names
        }
    )


def extra_column_name(source: Source, original_name: str) -> str:
    """Return the stored name for a column that is not in the source's schema, such as ``loans__note``.

    The source prefix prevents name collisions between sources, and special characters are URL-encoded.
    """
    return "__".join(
        quote(part, safe="").replace(".", "%2E")
        for part in (source.name, original_name.lower())
    )


def rare_extras_column_name(source: Source) -> str:
    """Return the name of the JSON column that holds extra fields too rare to be stored as separate columns."""
    return extra_column_name(source, "rare") + "+"


def holds_rare_extras(name: str) -> bool:
    """Return whether the name came from :func:`rare_extras_column_name`. URL-encoded names never end in ``+``."""
    return name.endswith("+")


def filter_extra_columns(names: Iterable[str]) -> list[str]:
    """Return the names generated by :func:`extra_column_name` or :func:`rare_extras_column_name`."""
    return [name for name in names if "__" in name]


def parse_extra_column_name(name: str) -> tuple[str, str]:
    """Split an extra column name into the source name and the original column name."""
    source_name, _, original_name = name.partition("__")
    return unquote(source_name), unquote(original_name)

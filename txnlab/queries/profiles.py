"""Data profiling queries for inspecting labelled transactions before balancing and training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlab.functions.prompts import CAPTIONS
from txnlab.operators import balancing, profiling
from txnlab.queries.sql_fragments import null_if_missing
from txnlab.sources.tables import read_cards

COUNTED_COLUMNS = (
    "is_fraud",
    "fraud_type",
    "transaction_type",
    "currency",
    "merchant_category",
    "merchant_country",
    "merchant_id",
    "customer_id",
)
PARTY_COLUMNS = ("merchant_id", "customer_id", "card_id", "device_id", "ip_address")
DOMINANT_SHARE = 0.004


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the labelled transactions."""
    return profiling.table_shape(read_cards(spark, data_dir))


TABLE_SHAPE_SQL = """
    SELECT count(*) AS n_rows,
           (SELECT CAST(count(*) AS INT) FROM (DESCRIBE card_transactions)) AS n_columns
    FROM card_transactions
"""


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraud, clean and invalid rows, and report whether the table can be balanced."""
    return balancing.class_counts(read_cards(spark, data_dir), F.col("is_fraud"))


def class_counts_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`class_counts` per merchant to locate class imbalance."""
    return balancing.class_counts(
        read_cards(spark, data_dir), F.col("is_fraud"), ["merchant_id"]
    )


_CLASS_COUNTS = """
    count(*) FILTER (is_fraud = 1) AS n_fraud,
    count(*) FILTER (is_fraud = 0) AS n_clean,
    count(*) FILTER (is_fraud IS NULL OR is_fraud NOT IN (0, 1)) AS n_other,
    n_fraud >= 1 AND n_clean >= n_fraud AS can_balance
    FROM card_transactions
"""
CLASS_COUNTS_SQL = f"SELECT {_CLASS_COUNTS}"
CLASS_COUNTS_BY_MERCHANT_SQL = (
    f"SELECT merchant_id, {_CLASS_COUNTS} GROUP BY merchant_id"
)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each value of the label, category and party columns, ranked by descending frequency."""
    return profiling.value_counts(read_cards(spark, data_dir), COUNTED_COLUMNS)


def _value_counts_sql(names: tuple[str, ...]) -> str:
    unpivoted = " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, CAST({name} AS VARCHAR) AS value FROM card_transactions"
        for name in names
    )
    has_value = f"{null_if_missing('value')} IS NOT NULL"
    return f"SELECT column_name, value, count(*) AS n_rows FROM ({unpivoted}) WHERE {has_value} GROUP BY ALL"


VALUE_COUNTS_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value) AS place
    FROM ({_value_counts_sql(COUNTED_COLUMNS)})
"""


def frequent_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants, customers, cards, devices and IP addresses in at least 0.4% of rows."""
    frequent = profiling.frequent_values(
        read_cards(spark, data_dir), PARTY_COLUMNS, DOMINANT_SHARE
    )
    return frequent.withColumnRenamed("n_rows", "approx_rows")


FREQUENT_VALUES_APPROX_SQL = f"""
    SELECT column_name, value, n_rows AS approx_rows FROM ({_value_counts_sql(PARTY_COLUMNS)})
    WHERE n_rows >= CAST({DOMINANT_SHARE} AS DOUBLE) * (SELECT count(*) FROM card_transactions)
"""


def field_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and estimate cardinality per model input, to size the encoding."""
    return profiling.field_cardinality(read_cards(spark, data_dir), list(CAPTIONS))

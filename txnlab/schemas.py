"""Table schemas used by the jobs: column names and Spark types, in column order."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

TRANSACTION_KEY = ("transaction_id",)

PAYMENT_COLUMNS = {
    "transaction_id": "string",
    "timestamp": "string",
    "customer_id": "string",
    "card_id": "string",
    "device_id": "string",
    "ip_address": "string",
    "merchant_id": "string",
    "merchant_category": "string",
    "merchant_country": "string",
    "merchant_city": "string",
    "merchant_latitude": "double",
    "merchant_longitude": "double",
    "transaction_type": "string",
    "amount": "double",
    "currency": "string",
}

LABEL_COLUMNS = {"is_fraud": "int", "fraud_type": "string"}

CARD_COLUMNS = PAYMENT_COLUMNS | LABEL_COLUMNS

INCOMING_COLUMNS = PAYMENT_COLUMNS | {"received_at": "timestamp_ntz"}

WALLET_COLUMNS = {
    "hour_no": "int",
    "transfer_type": "string",
    "amount": "double",
    "sender_id": "bigint",
    "sender_before": "double",
    "sender_after": "double",
    "receiver_id": "bigint",
    "receiver_before": "double",
    "receiver_after": "double",
    "isFraud": "int",
}

REQUEST_COLUMNS = {
    "request_id": "bigint",
    "received_at": "timestamp_ntz",
    "body": "string",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def require_columns(
    df: DataFrame, names: Iterable[str], source: str = "the input"
) -> None:
    """Raise ``ValueError`` if ``df`` is missing any column in ``names`` (case-sensitive)."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"{source} has no column named {', '.join(missing)}")

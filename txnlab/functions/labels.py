"""Column expressions for deriving a class label from the raw fraud flag and fraud type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnlab.functions.values import text_or_null

CLEAN = "CLEAN"

# The seven labels in class-index order, with the definitions used in the model's prompt.
CATALOG = {
    "CLEAN": "Legitimate transaction with no suspicious indicators.",
    "CARD_TESTING": "Small probing charges used to verify stolen card validity.",
    "ACCOUNT_TAKEOVER": "Unauthorized access using compromised customer credentials.",
    "GEO_ANOMALY": "Transaction originating from an implausible geographic location.",
    "MONEY_LAUNDERING_RING": "Structured transfer activity designed to obscure illicit funds.",
    "PHISHING": "Transaction preceded by social-engineering credential theft.",
    "IDENTITY_THEFT": "Account created or modified using a victim's stolen identity.",
}

LABELS = tuple(CATALOG)

# Unicode whitespace and the separators U+001C to U+001F. The highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def normalize_flag(flag: Column) -> Column:
    """Cast the flag to an integer, truncating toward zero and mapping null or NaN to 0."""
    return F.coalesce(F.nanvl(flag.cast("double"), F.lit(0.0)), F.lit(0.0)).cast("int")


def is_flagged(flag: Column) -> Column:
    """Return whether :func:`normalize_flag` is nonzero. Also true for values that overflow an int."""
    numeric_flag = flag.cast("double")
    return F.coalesce((F.abs(numeric_flag) >= 1) & ~F.isnan(numeric_flag), F.lit(False))


def normalize_fraud_type(fraud_type: Column) -> Column:
    """Cast the fraud type to a string, mapping missing values to an empty string."""
    return F.coalesce(text_or_null(fraud_type.cast("string")), F.lit(""))


def slugify_fraud_type(fraud_type: Column) -> Column:
    """Trim and lowercase the fraud type, replacing each space with ``_``."""
    stripped = F.btrim(normalize_fraud_type(fraud_type), F.lit(WHITE_SPACE))
    return F.replace(F.lower(stripped), F.lit(" "), F.lit("_"))


def slug_to_label(slug: Column) -> Column:
    """Uppercase the slug, or return CLEAN if it is empty. Unknown labels are not rejected."""
    return F.when(slug == "", CLEAN).otherwise(F.upper(slug))


def canonical_label(flag: Column, fraud_type: Column) -> Column:
    """Return CLEAN if the normalized flag is 0; otherwise derive the label from the fraud type."""
    return F.when(
        is_flagged(flag), slug_to_label(slugify_fraud_type(fraud_type))
    ).otherwise(CLEAN)


def label_issue(flag: Column, fraud_type: Column) -> Column:
    """Return an issue code if balancing would drop the row or its label is suspect, else null."""
    type_label = slug_to_label(slugify_fraud_type(fraud_type))
    return (
        F.when(flag.isNull(), "no_flag")
        .when(~flag.isin(0, 1), "odd_flag")
        .when(flag == 0, F.when(type_label != CLEAN, "typed_clean"))
        .when(type_label == CLEAN, "untyped_fraud")
        .when(~type_label.isin(*LABELS), "unknown_label")
    )

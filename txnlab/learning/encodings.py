"""Feature encodings that convert rows to model inputs.

Feature hashing maps every input into a fixed number of buckets. It needs no fitting step or special
handling of unseen and missing values, bounds the model size regardless of the data, and keeps
feature indices stable across training phases.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlab.functions.prompts import USER_PROMPT_PREFIX
from txnlab.functions.values import column, value_or_null
from txnlab.operators.columns import add_missing_columns


@dataclass(frozen=True)
class FeatureEncoding:
    """Feature definitions, written in Spark SQL so that they can be saved with a model.

    ``inputs`` maps input columns to their types. Expressions access them as fields of ``_input``,
    where absent columns and missing values are null. Each expression in ``terms`` produces one
    feature, and each in ``bags`` produces an array of features.
    """

    inputs: Mapping[str, str]
    terms: Sequence[str] = field(default_factory=list)
    bags: Sequence[str] = field(default_factory=list)
    n_buckets: int = 2**18

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add ``features``, each row's active hash buckets. The first is the intercept."""
        padded_df = add_missing_columns(df, dict.fromkeys(self.inputs))
        fields = [
            value_or_null(column(name).try_cast(data_type), data_type).alias(name)
            for name, data_type in self.inputs.items()
        ]
        input_df = padded_df.withColumn("_input", F.struct(*fields))
        return input_df.select(
            *map(column, df.columns), F.expr(self._sql()).alias("features")
        )

    def _sql(self) -> str:
        def build_bucket_sql(namespace: str, value: str) -> str:
            return f"int(pmod(xxhash64('{namespace}', {value}), {self.n_buckets}))"

        term_exprs = [
            build_bucket_sql(f"term {i}", term)
            for i, term in enumerate(["1", *self.terms])
        ]
        bag_exprs = [
            f"transform({bag}, item -> {build_bucket_sql(f'bag {i}', 'item')})"
            for i, bag in enumerate(self.bags)
        ]
        return "concat({})".format(
            ", ".join([f"array({', '.join(term_exprs)})", *bag_exprs])
        )


def _normalized_field_sql(field_name: str) -> str:
    return f"lower(trim(_input.{field_name}))"


def _log_bucket_sql(value_sql: str, buckets_per_doubling: float) -> str:
    return f"floor(sign({value_sql}) * log2(abs({value_sql}) + 1) * {buckets_per_doubling})"


_AMOUNT = "_input.amount"

# Exclude IDs, devices and addresses: they let a model memorise entities instead of patterns.
CARD_FIELDS = FeatureEncoding(
    inputs={
        "merchant_category": "string",
        "merchant_country": "string",
        "transaction_type": "string",
        "amount": "double",
    },
    terms=[
        _normalized_field_sql("merchant_category"),
        _normalized_field_sql("merchant_country"),
        _normalized_field_sql("transaction_type"),
        _log_bucket_sql(_AMOUNT, 0.5),
        _log_bucket_sql(_AMOUNT, 1),
        f"struct({_normalized_field_sql('merchant_category')}, {_log_bucket_sql(_AMOUNT, 0.5)})",
        f"struct({_normalized_field_sql('merchant_country')}, {_normalized_field_sql('transaction_type')})",
    ],
)

_EMPTIES_WALLET = "_input.sender_before > 0 AND _input.sender_after = 0"

WALLET_FIELDS = FeatureEncoding(
    inputs={
        "transfer_type": "string",
        "amount": "double",
        "sender_before": "double",
        "sender_after": "double",
    },
    terms=[
        _normalized_field_sql("transfer_type"),
        _log_bucket_sql(_AMOUNT, 1),
        _EMPTIES_WALLET,
        _log_bucket_sql(f"try_divide({_AMOUNT}, _input.sender_before)", 4),
        f"struct({_normalized_field_sql('transfer_type')}, {_EMPTIES_WALLET})",
    ],
)

# Matches a digit, a fractional part, or a word suffix that starts with a digit and has letters.
_NUMERAL_PATTERN = r"[\d.](?:(?<=\.)\d++|(?<=\d)\d{0,32}+[A-Za-z]\w*+)?"

# The system prompt is constant, so start at the first occurrence of the user prompt prefix. No
# field value precedes it, even one containing delimiters. Without the prefix, use the whole prompt.
_USER_PROMPT_SQL = (
    f"coalesce(substr(_input.prompt, instr(_input.prompt, '{USER_PROMPT_PREFIX}')), '')"
)

# One feature per user prompt line, with each numeral replaced by 0. This reduces numbers to their
# order of magnitude and IDs to their format.
PROMPT_LINES = FeatureEncoding(
    inputs={"prompt": "string"},
    bags=[
        rf"split(regexp_replace({_USER_PROMPT_SQL}, r'{_NUMERAL_PATTERN}', '0'), '\n')"
    ],
)

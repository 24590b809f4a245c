"""Tokenization of training texts, with sequence length and truncation reports."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlab.operators.splitting import label_or_total
from txnlab.schemas import require_columns
from txnlab.sources.vocabulary import Vocabulary, tokenize_texts

MAX_SEQ_LEN = 512
LOW_MEMORY_SEQ_LEN = 256

# In ChatML, the end marker and a line feed follow the answer.
TOKENS_AFTER_ANSWER = 2

# The rank error of a quantile is at most the group size divided by this value.
_QUANTILE_ACCURACY = 10_000


def tokenize_text(
    rows: DataFrame, vocabulary: Vocabulary, max_seq_len: int | None = MAX_SEQ_LEN
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``input_ids`` and a ``truncated`` flag.

    ``n_tokens`` counts the full text; ``input_ids`` holds the first ``max_seq_len`` ids, or all of
    them if it is ``None``. The answer comes last in an example, so it is truncated first.
    """
    require_columns(rows, ["text"])
    encoder = rows.sparkSession.sparkContext.broadcast(vocabulary.encoder)

    @F.arrow_udf("n_tokens int, input_ids array<int>")
    def tokenize(texts: pa.Array) -> pa.Array:
        return tokenize_texts(encoder.value, texts, max_seq_len)

    tokenized = rows.withColumn("_tokens", tokenize("text")).select("*", "_tokens.*")
    truncated = F.col("n_tokens") > F.size("input_ids")
    return tokenized.withColumn("truncated", truncated).drop("text", "_tokens")


def count_tokens(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, without sending the ids back from the Python worker."""
    return tokenize_text(rows, vocabulary, max_seq_len=1).drop("input_ids", "truncated")


def truncation_losses(
    token_counts: DataFrame,
    limits: Sequence[int] = (LOW_MEMORY_SEQ_LEN, MAX_SEQ_LEN),
    tokens_after_answer: int = TOKENS_AFTER_ANSWER,
) -> DataFrame:
    """Count truncated examples and answers, and dropped tokens, per ``max_seq_len`` and ``label``."""
    lengths = token_counts.groupBy("label", "n_tokens").count()
    n = F.col("count")
    excess = F.col("n_tokens") - F.col("max_seq_len")
    return (
        lengths.withColumn("max_seq_len", F.explode(F.lit(list(limits))))
        .groupBy("max_seq_len", "label")
        .agg(
            F.sum(n).alias("n_examples"),
            F.sum(F.when(excess > 0, n).otherwise(0)).alias("n_truncated"),
            F.sum(F.when(excess > tokens_after_answer, n).otherwise(0)).alias(
                "n_answer_cut"
            ),
            F.sum(F.greatest(excess, F.lit(0)) * n).alias("tokens_dropped"),
        )
    )


def length_quantiles(
    token_counts: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return approximate quantiles and the exact maximum of ``n_tokens``, per label and overall."""
    probabilities = [percent / 100 for percent in percents]
    stats = token_counts.rollup("label").agg(
        label_or_total().alias("shown"),
        F.count("*").alias("n_examples"),
        F.percentile_approx("n_tokens", probabilities, _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
        F.max("n_tokens").alias("max_tokens"),
    )
    quantiles = [
        F.col("quantiles")[i].alias(f"p{percent}") for i, percent in enumerate(percents)
    ]
    return stats.select(
        F.col("shown").alias("label"), "n_examples", *quantiles, "max_tokens"
    )

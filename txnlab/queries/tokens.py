"""Tokenization, batching and training token budget queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlab.functions.prompts import CAPTIONS
from txnlab.functions.values import floor_div
from txnlab.operators import batching, tokenizing
from txnlab.operators.examples import example_text, select_examples, with_text
from txnlab.operators.labelling import with_label
from txnlab.operators.ordering import with_sorted_position
from txnlab.operators.splitting import balance_and_split
from txnlab.plans.batches import write_training_batches
from txnlab.queries.sampling import assign_chronological_phases
from txnlab.schemas import TRANSACTION_KEY
from txnlab.sources.datasets import read_dataset, write_dataset
from txnlab.sources.tables import read_cards, read_table, ensure_min_partitions
from txnlab.sources.vocabulary import default_vocabulary
from txnlab.sources.workspace import new_temp_path


def _examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_text(with_label(ensure_min_partitions(read_cards(spark, data_dir))))


def tokenize_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each stored example, truncating to the maximum sequence length."""
    dataset_dir = new_temp_path(spark, "prepared")
    write_dataset(
        _examples(spark, data_dir).select("transaction_id", "text"), dataset_dir
    )
    tokenized = tokenizing.tokenize_text(
        read_dataset(spark, dataset_dir), default_vocabulary()
    )
    return tokenized.select("transaction_id", "n_tokens", "input_ids", "truncated")


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the truncated token IDs and full token count of each document, in any language."""
    documents = ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    tokenized = tokenizing.tokenize_text(documents, default_vocabulary(markers=()))
    return tokenized.select("doc_id", "n_tokens", "input_ids", "truncated")


def truncation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report truncated examples and answers per label at the default and low-memory limits."""
    token_counts = tokenizing.count_tokens(
        _examples(spark, data_dir), default_vocabulary()
    )
    return tokenizing.truncation_losses(token_counts)


def token_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute token length quantiles per label, to help choose the maximum sequence length."""
    token_counts = tokenizing.count_tokens(
        _examples(spark, data_dir), default_vocabulary()
    )
    return tokenizing.length_quantiles(token_counts)


def epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshuffle transactions for each of three epochs and assign them to batches and steps."""
    ids = read_cards(spark, data_dir).select(*TRANSACTION_KEY)
    batched = batching.assign_epoch_batches(ids, TRANSACTION_KEY)
    return batched.select("epoch", "pos", "transaction_id", "batch", "step")


def resume_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`epoch_batches` left after the last checkpoint of a run stopped halfway."""
    ids = read_cards(spark, data_dir).select(*TRANSACTION_KEY)
    n_examples = ids.count()
    halfway_step = (
        batching.EPOCHS * batching.DEFAULT_LAYOUT.steps_per_epoch(n_examples) // 2
    )
    remaining = batching.get_remaining_batches(
        ids, TRANSACTION_KEY, n_examples, halfway_step
    )
    return remaining.select("epoch", "pos", "transaction_id", "batch", "global_step")


def pad_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch examples in ID order, pad to each batch's longest sequence, and add attention masks."""
    labelled = select_examples(with_label(read_cards(spark, data_dir)))
    numbered = with_sorted_position(labelled, [F.col("transaction_id")])
    batched = numbered.withColumn(
        "batch", floor_div(F.col("pos"), batching.DEFAULT_LAYOUT.batch_size)
    )
    text = example_text(batched)
    padded = batching.tokenize_and_pad(
        batched, text, TRANSACTION_KEY, default_vocabulary()
    )
    return padded.select(
        "transaction_id", "batch", "n_real", "input_ids", "attention_mask"
    )


def phase_training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance, split, tokenize, shuffle and pad examples, and write them for an external trainer."""
    phased = balance_and_split(with_label(read_cards(spark, data_dir))).dropna(
        subset="phase"
    )
    examples = select_examples(phased, keep=["phase"])
    output_dir = new_temp_path(spark, "batches")
    text = example_text(examples)
    return write_training_batches(examples, output_dir, default_vocabulary(), text=text)


def phase_token_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the examples, batches, optimizer steps and tokens in each chronological phase."""
    phased = assign_chronological_phases(read_cards(spark, data_dir), *CAPTIONS)
    return batching.compute_token_budget(
        tokenizing.count_tokens(with_text(phased), default_vocabulary())
    )

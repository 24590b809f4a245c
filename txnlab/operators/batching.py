"""Assigning training examples to epochs, batches and optimizer steps, and padding the batches."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlab.functions.values import ceil_div, floor_div
from txnlab.operators.ordering import SEED, with_random_position
from txnlab.operators.tokenizing import MAX_SEQ_LEN
from txnlab.schemas import to_ddl
from txnlab.session import shuffle_partitions
from txnlab.sources.vocabulary import END_OF_TEXT, Vocabulary, tokenize_texts

EPOCHS = 3
PHASE_EPOCHS = (3, 2, 2)
CHECKPOINT_EVERY = 50


@dataclass(frozen=True)
class BatchLayout:
    """Batch and optimizer step sizes. A final partial batch or step is never dropped."""

    batch_size: int = 4
    batches_per_step: int = 4
    checkpoint_every: int = CHECKPOINT_EVERY

    def __post_init__(self):
        if min(self.batch_size, self.batches_per_step, self.checkpoint_every) < 1:
            raise ValueError(f"every size must be at least 1 in {self}")

    @property
    def step_size(self) -> int:
        """Examples per optimizer step."""
        return self.batch_size * self.batches_per_step

    def steps_per_epoch(self, n_examples: int) -> int:
        """Return the number of optimizer steps in one epoch."""
        return -(-n_examples // self.step_size)

    def last_checkpoint(self, n_examples: int, steps_done: int) -> int:
        """Return the latest checkpointed step. Checkpoints occur periodically and at epoch ends."""
        periods = (self.checkpoint_every, max(self.steps_per_epoch(n_examples), 1))
        return max(steps_done - steps_done % period for period in periods)


DEFAULT_LAYOUT = BatchLayout()


def epochs_for_phase(epochs: Sequence[int] = PHASE_EPOCHS) -> Column:
    """Return the number of training epochs for each row's ``phase``."""
    return F.element_at(F.lit(list(epochs)), F.col("phase"))


def assign_epoch_batches(
    df: DataFrame,
    key: Sequence[str],
    epochs: Column | int = EPOCHS,
    layout: BatchLayout = DEFAULT_LAYOUT,
    strata: Sequence[str] = (),
    seed: int = SEED,
    first_epoch: int = 1,
) -> DataFrame:
    """Repeat each row per ``epoch`` and assign its ``pos``, ``batch`` and ``step`` in that epoch.

    Each stratum, such as a phase, is a separate training run. The order within an epoch does not
    depend on which other epochs are requested.
    """
    epoch_numbers = F.sequence(F.lit(first_epoch), F.lit(epochs), F.lit(1))
    exploded_df = df.withColumn("epoch", F.explode(epoch_numbers))
    ranked_df = with_random_position(
        exploded_df, ["epoch", *key], [*strata, "epoch"], seed, "epoch"
    )
    pos = F.col("pos")
    return ranked_df.drop("stratum_size").withColumns(
        {
            "batch": floor_div(pos, layout.batch_size),
            "step": floor_div(pos, layout.step_size),
        }
    )


def get_remaining_batches(
    df: DataFrame,
    key: Sequence[str],
    n_examples: int,
    steps_done: int,
    epochs: int = EPOCHS,
    layout: BatchLayout = DEFAULT_LAYOUT,
    seed: int = SEED,
) -> DataFrame:
    """Return the :func:`assign_epoch_batches` rows after an interrupted run's last checkpoint.

    Adds ``global_step``, numbered from 1 across epochs. Completed epochs are not shuffled.
    """
    steps_per_epoch = layout.steps_per_epoch(n_examples)
    saved_step = layout.last_checkpoint(n_examples, steps_done)
    first_epoch = min(saved_step // max(steps_per_epoch, 1) + 1, epochs)
    batches_df = assign_epoch_batches(
        df, key, epochs, layout, seed=seed, first_epoch=first_epoch
    )
    global_step = (
        (F.col("epoch").cast("bigint") - 1) * steps_per_epoch + F.col("step") + 1
    )
    return batches_df.withColumn("global_step", global_step).filter(
        F.col("global_step") > saved_step
    )


def pad_batches(df: DataFrame, batch: Sequence[str], pad_id: int) -> DataFrame:
    """Right-pad ``input_ids`` to the longest sequence in each ``batch``.

    Adds ``n_real`` and ``attention_mask``. The mask is derived from lengths rather than ids,
    because the pad token may also occur in a text.
    """
    width = F.max(F.size("input_ids")).over(Window.partitionBy(*batch))
    return _pad_to_width(df.withColumn("_width", width), pad_id)


def tokenize_and_pad(
    df: DataFrame,
    text: Column,
    keep_cols: Sequence[str],
    vocabulary: Vocabulary,
    max_seq_len: int = MAX_SEQ_LEN,
    pad_token: str = END_OF_TEXT,
    batch: Sequence[str] = ("batch",),
) -> DataFrame:
    """Tokenize ``text`` and pad like :func:`pad_batches`, without shuffling the token ids.

    Rows are repartitioned by ``batch`` while still narrow, then rendered, tokenized and measured
    in one pass. Input columns other than ``batch`` and ``keep_cols`` are dropped.
    """
    encoder = df.sparkSession.sparkContext.broadcast(vocabulary.encoder)
    # Fix the partition count so AQE does not coalesce these small but expensive-to-process rows.
    n_partitions = shuffle_partitions(df.sparkSession)
    partitioned_df = df.repartition(n_partitions, *batch).sortWithinPartitions(*batch)
    texts_df = partitioned_df.select(*keep_cols, *batch, text.alias("text"))

    def find_batch_starts(chunk: pa.RecordBatch) -> np.ndarray:
        return np.flatnonzero(
            np.any([np.diff(chunk[name], prepend=-1) for name in batch], axis=0)
        )

    def with_widths(chunk: pa.RecordBatch) -> pa.RecordBatch:
        starts = find_batch_starts(chunk)
        widths = np.maximum.reduceat(
            chunk["input_ids"].value_lengths().to_numpy(), starts
        )
        sizes = np.diff(starts, append=len(chunk))
        return chunk.append_column("_width", pa.array(np.repeat(widths, sizes)))

    def tokenize(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for chunk in chunks:
            ids = tokenize_texts(encoder.value, chunk["text"], max_seq_len).field(
                "input_ids"
            )
            tokenized = chunk.drop_columns("text").append_column("input_ids", ids)
            # The last training batch in a chunk may continue into the next chunk.
            pending = pa.concat_batches([*carryover, tokenized])
            last_start = find_batch_starts(pending)[-1]
            carryover = [pending[last_start:]]
            yield with_widths(pending[:last_start])
        yield from map(with_widths, carryover)

    passthrough_types = dict(texts_df.drop("text").dtypes)
    schema = to_ddl(passthrough_types | {"input_ids": "array<int>", "_width": "int"})
    return _pad_to_width(
        texts_df.mapInArrow(tokenize, schema), vocabulary.id_of(pad_token)
    )


def _pad_to_width(df: DataFrame, pad_id: int) -> DataFrame:
    n_real = F.size("input_ids")

    def pad(values: Column, pad_value: int) -> Column:
        return F.concat(
            values, F.array_repeat(F.lit(pad_value), F.col("_width") - n_real)
        )

    return df.withColumns(
        {
            "n_real": n_real,
            "input_ids": pad(F.col("input_ids"), pad_id),
            "attention_mask": pad(F.array_repeat(F.lit(1), n_real), 0),
        }
    ).drop("_width")


def compute_token_budget(
    token_counts_df: DataFrame,
    epochs: Sequence[int] = PHASE_EPOCHS,
    layout: BatchLayout = DEFAULT_LAYOUT,
    max_seq_len: int = MAX_SEQ_LEN,
) -> DataFrame:
    """Compute total batches, steps and tokens per ``phase`` from each row's ``n_tokens``."""
    phase_totals_df = token_counts_df.groupBy("phase").agg(
        F.count("*").alias("n_examples"),
        F.sum(F.least("n_tokens", F.lit(max_seq_len))).alias("tokens"),
        F.count_if(F.col("n_tokens") > max_seq_len).alias("n_truncated"),
    )
    n_epochs = epochs_for_phase(epochs)
    n_examples = F.col("n_examples")
    return phase_totals_df.select(
        "phase",
        "n_examples",
        n_epochs.alias("epochs"),
        (n_epochs * ceil_div(n_examples, layout.batch_size)).alias("total_batches"),
        (n_epochs * ceil_div(n_examples, layout.step_size)).alias("total_steps"),
        (n_epochs * F.col("tokens")).alias("total_tokens"),
        "n_truncated",
    )

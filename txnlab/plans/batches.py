"""The batch job: everything that an outside trainer consumes, for every phase and epoch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlab.operators.batching import (
    DEFAULT_LAYOUT,
    PHASE_EPOCHS,
    BatchLayout,
    assign_epoch_batches,
    epochs_for_phase,
    tokenize_and_pad,
)
from txnlab.operators.ordering import SEED
from txnlab.operators.tokenizing import MAX_SEQ_LEN
from txnlab.schemas import TRANSACTION_KEY, require_columns
from txnlab.sources.datasets import read_dataset, write_whole_dataset_in_parts
from txnlab.sources.vocabulary import END_OF_TEXT, Vocabulary

_PLACE = ("phase", "epoch", "pos", "batch", "step")


def write_training_batches(
    examples: DataFrame,
    output: str,
    vocabulary: Vocabulary,
    epochs: Sequence[int] = PHASE_EPOCHS,
    layout: BatchLayout = DEFAULT_LAYOUT,
    max_seq_len: int = MAX_SEQ_LEN,
    pad_token: str = END_OF_TEXT,
    seed: int = SEED,
    text: Column | None = None,
) -> DataFrame:
    """Tokenize, shuffle and pad phased examples into ``output/phase=N/epoch=M``; return them all.

    ``epochs`` has the number of epochs for each phase, and the rows of a batch lie together in one
    file. Many base models have no pad token, so the default is their end-of-text token.

    Token ids are never shuffled. Given the ``text`` as an expression over the examples' fields, the
    job does not shuffle texts either; by default it is their ``text`` column.
    """
    stored_text = ["text"] if text is None else []
    require_columns(
        examples, ["phase", *TRANSACTION_KEY, *stored_text], "the phased dataset"
    )
    own_epochs = epochs_for_phase(epochs)
    placed = assign_epoch_batches(
        examples, TRANSACTION_KEY, own_epochs, layout, ["phase"], seed
    )
    padded = tokenize_and_pad(
        placed,
        F.col("text") if text is None else text,
        ["pos", "step", *TRANSACTION_KEY],
        vocabulary,
        max_seq_len,
        pad_token,
        batch=["phase", "epoch", "batch"],
    )
    batches = padded.select(*_PLACE, *TRANSACTION_KEY, "input_ids", "attention_mask")

    runs = [
        {"phase": phase, "epoch": epoch}
        for phase, n_epochs in enumerate(epochs, start=1)
        for epoch in range(1, n_epochs + 1)
    ]
    write_whole_dataset_in_parts(batches, output, ["phase", "epoch"], runs)
    return read_dataset(examples.sparkSession, output, required=()).select(
        *batches.columns
    )

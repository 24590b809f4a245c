"""Maintain the prepared dataset and its label counts from a stream of labelled transactions."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txnlab.functions.prompts import CHATML, ChatTemplate
from txnlab.operators.examples import select_examples, with_text
from txnlab.operators.labelling import with_label
from txnlab.operators.profiling import label_counts
from txnlab.streaming.sinks import start_append_sink, start_overwrite_sink


def start_preparing(
    transactions: DataFrame,
    output: str,
    template: ChatTemplate = CHATML,
    every: str | None = None,
) -> StreamingQuery:
    """Append a training example for each incoming transaction to the dataset at ``output``."""
    examples_df = select_examples(with_text(with_label(transactions), template))
    return start_append_sink(examples_df, output, every)


def start_counting_labels(
    transactions: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a running row count (``n_rows``) per ``label`` in ``output``."""
    return start_overwrite_sink(label_counts(with_label(transactions)), output, every)

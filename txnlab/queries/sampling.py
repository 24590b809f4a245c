"""Deterministic sampling, shuffling, class balancing and phase splitting queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlab.functions.timestamps import parse_instant
from txnlab.operators import balancing, ordering, sampling, splitting
from txnlab.operators.labelling import with_label
from txnlab.queries.sql_fragments import TIME_ORDERED_CTES, LABELLED_CTES
from txnlab.schemas import TRANSACTION_KEY
from txnlab.sources.tables import read_cards, read_table
from txnlab.sources.workspace import checkpoint_eagerly


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample exactly 10% of the transactions, rounded down."""
    cards = read_cards(spark, data_dir)
    n_rows = cards.count()
    return sampling.sample_exact(
        cards, n_rows // 10, TRANSACTION_KEY, population=n_rows
    )


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction with ``pos``, its position in a random order."""
    return ordering.shuffle_rows(read_cards(spark, data_dir), TRANSACTION_KEY)


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all fraud rows and downsample clean rows to the same count, without writing files."""
    cards = read_cards(spark, data_dir)
    return balancing.balance_classes(cards, F.col("is_fraud"), TRANSACTION_KEY)


def balance_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all fraud rows and approximately as many clean rows, using one count and one filter."""
    cards = read_cards(spark, data_dir)
    return balancing.balance_classes_approx(cards, F.col("is_fraud"), TRANSACTION_KEY)


def balance_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance non-payment data: keep all toxic documents and as many non-toxic ones, shuffled."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    # Sample and number the IDs first, so the text column is read and shuffled only once.
    labelled = checkpoint_eagerly(labels.join(documents, "doc_id", "semi"))
    balanced = balancing.balance_classes(labelled, F.col("toxic"), ["doc_id"])
    shuffled = ordering.shuffle_rows(balanced, ["doc_id"])
    return shuffled.join(documents, "doc_id").select(
        "pos", "doc_id", "toxic", "lang", "text"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign transactions to phases in a 40/30/30 split, stratified by label."""
    phased = splitting.stratified_split(
        with_label(read_cards(spark, data_dir)), TRANSACTION_KEY
    )
    return phased.select("transaction_id", "label", "phase")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of :func:`stratified_split` by phase and label, with phase totals."""
    return splitting.split_summary(stratified_split(spark, data_dir))


def split_summary_sql(class_sizes_sql: str) -> str:
    """Build SQL summarizing a 40/30/30 split, given a query of row counts ``n`` per ``label``."""
    return f"""
        SELECT phase, coalesce(label, 'total') AS label, CAST(sum(n_rows) AS BIGINT) AS n_rows
        FROM (
            SELECT label, unnest([1, 2, 3]) AS phase,
                   unnest([4 * n // 10, 7 * n // 10 - 4 * n // 10, n - 7 * n // 10]) AS n_rows
            FROM ({class_sizes_sql})
        ) sized
        WHERE sized.n_rows > 0 GROUP BY GROUPING SETS ((phase, sized.label), (phase))
    """


SPLIT_SUMMARY_SQL = split_summary_sql(
    f"WITH {LABELLED_CTES} SELECT label, count(*) AS n FROM labelled GROUP BY label"
)


def assign_chronological_phases(cards: DataFrame, *keep: str) -> DataFrame:
    """Return the ``keep`` columns, ``label``, and chronological ``pos`` and ``phase`` per label."""
    instant = parse_instant(F.col("timestamp")).alias("instant")
    timestamped = with_label(cards).select(*keep, "label", instant)
    return splitting.sequential_split(
        timestamped, F.col("instant"), TRANSACTION_KEY
    ).drop("instant")


def sequential_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each label 40/30/30 chronologically, so later phases train on later transactions."""
    return assign_chronological_phases(read_cards(spark, data_dir), "transaction_id")


SEQUENTIAL_SPLIT_SQL = (
    f"WITH {TIME_ORDERED_CTES} SELECT transaction_id, label, pos, phase FROM phased"
)

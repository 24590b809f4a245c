"""Queries that derive class labels and audit label quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlab.functions.labels import normalize_flag, slugify_fraud_type
from txnlab.operators import labelling, profiling
from txnlab.queries.sql_fragments import (
    ALIASED_CTES,
    LABELLED_CTES,
    LABEL_LITERALS,
    SLUG_LABEL,
)
from txnlab.sources.tables import read_cards, read_table


def canonical_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's normalized fraud flag, fraud type slug, and derived label."""
    return labelling.with_label(read_cards(spark, data_dir)).select(
        "transaction_id",
        normalize_flag(F.col("is_fraud")).alias("flag"),
        slugify_fraud_type(F.col("fraud_type")).alias("slug"),
        "label",
    )


CANONICAL_LABEL_SQL = (
    f"WITH {LABELLED_CTES} SELECT transaction_id, flag, slug, label FROM labelled"
)


def relabel_with_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each transaction with user-defined aliases and add its index in the label catalog."""
    aliases_df = read_table(spark, data_dir, "label_aliases")
    labelled_df = labelling.with_aliased_label(read_cards(spark, data_dir), aliases_df)
    indexed_df = labelling.with_class_index(
        labelled_df, read_table(spark, data_dir, "label_catalog")
    )
    return indexed_df.select("transaction_id", "label", "class_index")


RELABEL_WITH_ALIASES_SQL = f"""
    WITH {ALIASED_CTES},
    indexed AS (
        SELECT label, CAST(row_number() OVER (ORDER BY sort_no, label) - 1 AS INT) AS class_index
        FROM label_catalog
    )
    SELECT transaction_id, label, class_index FROM aliased LEFT JOIN indexed USING (label)
"""


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per label and rank the labels by descending count."""
    return profiling.label_distribution(
        labelling.with_label(read_cards(spark, data_dir))
    )


LABEL_DISTRIBUTION_SQL = f"""
    WITH {LABELLED_CTES}
    SELECT label, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, label) AS place
    FROM labelled GROUP BY label
"""


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that balancing would drop or that could be silently mislabelled."""
    issues_df = labelling.audit_labels(read_cards(spark, data_dir))
    return issues_df.select(
        "transaction_id", "is_fraud", "fraud_type", "label", "issue"
    )


LABEL_AUDIT_SQL = f"""
    WITH {LABELLED_CTES}
    SELECT transaction_id, is_fraud, fraud_type, label, CASE
        WHEN is_fraud IS NULL THEN 'no_flag'
        WHEN is_fraud NOT IN (0, 1) THEN 'odd_flag'
        WHEN is_fraud = 0 AND {SLUG_LABEL} <> 'CLEAN' THEN 'typed_clean'
        WHEN is_fraud = 1 AND label = 'CLEAN' THEN 'untyped_fraud'
        WHEN label NOT IN ({LABEL_LITERALS}) THEN 'unknown_label'
    END AS issue
    FROM labelled WHERE issue IS NOT NULL
"""

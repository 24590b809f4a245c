"""Labelling transactions with the seven standard classes or with user-defined classes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlab.functions.labels import (
    CLEAN,
    canonical_label,
    is_flagged,
    label_issue,
    slugify_fraud_type,
    slug_to_label,
)
from txnlab.functions.values import column, constant_array
from txnlab.operators.lookups import collect_settings, join_lookup
from txnlab.operators.ordering import with_sorted_position
from txnlab.schemas import require_columns


def with_label(
    df: DataFrame, flag_col: str = "is_fraud", type_col: str = "fraud_type"
) -> DataFrame:
    """Add the canonical ``label``. Raises ``ValueError`` if either label column is missing."""
    require_columns(df, [flag_col, type_col])
    return df.withColumn("label", canonical_label(column(flag_col), column(type_col)))


def with_aliased_label(
    df: DataFrame,
    aliases_df: DataFrame,
    flag_col: str = "is_fraud",
    type_col: str = "fraud_type",
) -> DataFrame:
    """Add ``label``, first looking up each flagged row's slug in ``aliases_df``.

    ``aliases_df`` maps ``raw_key`` to ``label``. Keys must be unique and are matched exactly.
    Aliases are not chained.
    """
    require_columns(df, [flag_col, type_col])
    lookup_df = aliases_df.select(
        F.col("raw_key").alias("_slug"), F.col("label").alias("_alias")
    )
    slug = F.col("_slug")
    slugged_df = df.withColumn(
        "_slug",
        F.when(is_flagged(column(flag_col)), slugify_fraud_type(column(type_col))),
    )
    joined_df = join_lookup(slugged_df, lookup_df, "_slug", "left")
    label = F.coalesce("_alias", slug_to_label(slug), F.lit(CLEAN))
    return joined_df.withColumn("label", label).drop("_slug", "_alias")


def load_catalog(catalog_df: DataFrame) -> Mapping[str, str | None]:
    """Load a ``label``-to-``meaning`` mapping in class-index order (``sort_no``, ``label``)."""
    entries = collect_settings(
        catalog_df.select("label", "sort_no", "meaning"), "the label catalogue"
    )
    entries.sort(key=lambda entry: (entry["sort_no"], entry["label"]))
    return {entry["label"]: entry["meaning"] for entry in entries}


def class_index(label: Column, labels: Sequence) -> Column:
    """Return the label's 0-based index in ``labels``, independent of the data; null if unknown."""
    position = F.array_position(constant_array(*labels), label) if labels else F.lit(0)
    return F.when(position > 0, position - 1).cast("int")


def with_class_index(labelled_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Add ``class_index`` in :func:`load_catalog` order. Supports a catalogue of any size."""
    sort_cols = [F.col("sort_no"), F.col("label")]
    ranked_df = with_sorted_position(catalog_df.select(sort_cols), sort_cols)
    lookup_df = ranked_df.select("label", F.col("pos").cast("int").alias("class_index"))
    return join_lookup(labelled_df, lookup_df, "label", "left")


def audit_labels(
    df: DataFrame, flag_col: str = "is_fraud", type_col: str = "fraud_type"
) -> DataFrame:
    """Return the rows with label quality issues, adding ``label`` and ``issue``."""
    issue = label_issue(column(flag_col), column(type_col))
    return (
        with_label(df, flag_col, type_col)
        .withColumn("issue", issue)
        .filter(F.col("issue").isNotNull())
    )

"""Schema alignment for tables with different columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_missing_columns(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add each column in ``defaults`` that ``df`` lacks, using its default value or expression."""
    existing = {name.lower() for name in df.columns}
    missing = {
        name: F.lit(value)
        for name, value in defaults.items()
        if name.lower() not in existing
    }
    return df.withColumns(missing) if missing else df

"""Per-site line deduplication: remove boilerplate lines that appear on many of a host's pages."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlab.functions.values import column
from txnlab.llm.frames import (
    let,
    salted_join,
    materialize,
    unique_column_name,
    text_or_empty,
)
from txnlab.schemas import require_columns
from txnlab.sources.workspace import scratch_dir

MAX_RATIO = 0.02

# Minimum page count for a boilerplate line; on a small site, even rare lines exceed the ratio.
MIN_PAGES = 5

# Broadcast up to this many line hashes (8 bytes each); above that, documents are shuffled once.
MAX_BROADCAST_LINES = 500_000

_WHITESPACE_CHARS = " \t\r\x0b\x0c"


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without ``www.``, or null if it has none."""
    host_pattern = (
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
    )
    return F.nullif(F.regexp_extract(F.lower(url), host_pattern, 1), F.lit(""))


def find_boilerplate_by_host(
    docs: DataFrame,
    host: Column,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    copies_count_once: bool = False,
) -> DataFrame:
    """Return ``site`` (host hash), ``n_pages`` and hashed ``lines`` for each host with boilerplate.

    Regardless of host size, ``lines`` is bounded by ``1 / max_ratio`` times its mean lines per page.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError(f"max_ratio must be above 0 and at most 1, not {max_ratio}")
    # Give every page one null sentinel line so that the same aggregation also counts pages.
    line_hashes = F.transform(F.split(text_or_empty(), "\n"), _hash_line)
    distinct_hashes = F.array_union(line_hashes, F.array(F.lit(None).cast("long")))
    pages_df = docs.select(
        _hash_host(host).alias("site"), distinct_hashes.alias("lines")
    )
    if copies_count_once:
        pages_df = pages_df.distinct()
    lines_df = pages_df.select("site", F.explode_outer("lines").alias("line"))
    with scratch_dir(docs.sparkSession) as temp_dir:
        counts_df = (
            lines_df.groupBy("site", "line").count().filter(F.col("count") >= min_pages)
        )
        counts_df = materialize(counts_df, "line-counts", temp_dir)
        page_counts_df = counts_df.filter("line IS NULL").select(
            "site", F.col("count").alias("n_pages")
        )
        boilerplate_df = (
            salted_join(
                counts_df.filter("line IS NOT NULL"),
                page_counts_df,
                "site",
                "n_pages",
                F.col("line"),
            )
            .filter(F.col("count") / F.col("n_pages") > max_ratio)
            .groupBy("site", "n_pages")
            .agg(F.sort_array(F.collect_list("line")).alias("lines"))
        )
        return materialize(boilerplate_df, "boilerplate")


def remove_boilerplate(
    docs: DataFrame,
    host: Column,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    max_broadcast_lines: int = MAX_BROADCAST_LINES,
    copies_count_once: bool = False,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_ratio`` of their host's pages.

    Adds ``n_lines`` and ``n_lines_removed``; other columns are preserved. Lines are trimmed for
    comparison and counted once per page. Blank lines are kept, as are lines exactly at the ratio
    or on fewer than ``min_pages`` pages. Rows without a host are grouped as one site. Null text
    stays null and counts as one blank line.

    Every row counts as a page, including duplicates. With ``copies_count_once``, a host's pages
    with the same lines count once, so that a heavily duplicated page is not removed as boilerplate.
    """
    require_columns(docs, ["text"])
    site_col, n_pages_col, lines_col, content_col = (
        unique_column_name(docs, x) for x in ("site", "pages", "lines", "kept")
    )
    boilerplate_df = find_boilerplate_by_host(
        docs, host, max_ratio, min_pages, copies_count_once
    )
    boilerplate_df = boilerplate_df.toDF(site_col, n_pages_col, lines_col)

    pages_df = docs.withColumn(site_col, _hash_host(host))
    if (
        boilerplate_df.agg(F.sum(F.size(lines_col))).first()[0] or 0
    ) <= max_broadcast_lines:
        pages_df = pages_df.join(F.broadcast(boilerplate_df), site_col, "left")
    else:
        hashable_cols = (
            column(name)
            for name, dtype in docs.dtypes
            if not re.search("map<|variant", dtype)
        )
        pages_df = salted_join(
            pages_df,
            boilerplate_df,
            site_col,
            n_pages_col,
            F.struct(*hashable_cols),
            "left",
        )

    all_lines = F.split(text_or_empty(), "\n")
    content_lines = F.filter(
        all_lines, lambda line: ~_is_in_sorted_array(_hash_line(line), F.col(lines_col))
    )
    output_cols = {
        "text": F.when(F.isnotnull("text"), F.array_join(content_col, "\n")),
        "n_lines": F.size(all_lines).cast("long"),
        "n_lines_removed": (F.size(all_lines) - F.size(content_col)).cast("long"),
    }
    return (
        pages_df.withColumn(content_col, content_lines)
        .withColumns(output_cols)
        .drop(site_col, n_pages_col, lines_col, content_col)
    )


def _hash_host(host: Column) -> Column:
    return F.xxhash64(host.cast("string"))


def _hash_line(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    return let(
        F.btrim(line, F.lit(_WHITESPACE_CHARS)),
        lambda trimmed: F.when(trimmed != "", F.xxhash64(trimmed)),
    )


def _is_in_sorted_array(value: Column, sorted_array: Column) -> Column:
    """Test membership by binary search; ``array_contains`` would be quadratic on long pages."""

    def binary_search(target: Column) -> Column:
        def advance(idx: Column, exponent: Column) -> Column:
            next_idx = idx + F.call_function("shiftleft", F.lit(1), exponent)
            return F.when(F.get(sorted_array, next_idx) <= target, next_idx).otherwise(
                idx
            )

        exponents = F.sequence(F.log2(F.size(sorted_array)).cast("int") + 1, F.lit(0))
        return F.get(sorted_array, F.aggregate(exponents, F.lit(0), advance)) == target

    return F.coalesce(let(value, binary_search), F.lit(False))

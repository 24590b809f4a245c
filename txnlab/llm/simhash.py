"""Near-duplicate detection by Hamming distance between document SimHash fingerprints.

Identical fingerprints are deduplicated first, then replicated into size-bounded buckets (cells) so
that any two within the distance threshold share a bucket. Each bucket is searched with a Gray-order
index and emits at most one edge per fingerprint rather than all pairs. Spark then computes the
connected components of these edges.

A large cluster of near duplicates produces oversized buckets. These are first searched block by
block, which connects nearly all of the cluster. Only the remaining outliers then need to be
compared across blocks.
"""

import functools
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlab.llm.components import find_connected_components
from txnlab.llm.frames import (
    document_key,
    map_texts,
    salted_join,
    materialize,
    get_column_type,
    unique_column_name,
)
from txnlab.llm.gray_index import find_linked_components
from txnlab.llm.texts import (
    Words,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    utf8_view,
)
from txnlab.operators.ordering import with_sorted_position
from txnlab.schemas import require_columns
from txnlab.sources.workspace import scratch_dir

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_CELL_SIZE = 50_000

_SEED = 42

# Bucket key columns. The bounded key adds a block pair to subdivide oversized buckets.
_CELL = ["mask", "pattern"]
_BOUNDED_CELL = [*_CELL, "block", "partner"]


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of ``text`` as a long, by bitwise majority vote of XXH64 shingle hashes.

    Ties produce a 0 bit. ASCII letters are lowercased, and every occurrence of a shingle counts.
    Text shorter than ``shingle_words`` words forms one shingle, and text with no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    return map_texts(
        lambda: functools.partial(_compute_fingerprints, size=shingle_words), "long"
    )


def gray_rank(bits: Column) -> Column:
    """Return the reflected Gray code rank of a 64-bit pattern, offset to sort as a signed long."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits.bitwiseXOR(F.lit(-(2**63)))


def cluster_fingerprints(
    rows: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_cell_size: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Cluster fingerprints into connected components by Hamming distance.

    Returns one row per ``fingerprint`` with its minimum ``key``, its row count (``n_rows``) and the
    minimum key in its component (``root``).

    Rows with different fingerprints must have different keys. ``max_cell_size`` limits the index
    size per task and does not affect the result.
    """
    if not 0 <= max_distance < 16 or max_cell_size < 2:
        raise ValueError(
            "max_distance must be from 0 to 15, and max_cell_size at least 2"
        )
    distinct_df = rows.groupBy("fingerprint").agg(
        F.min("key").alias("key"), F.count("*").alias("n_rows")
    )
    with scratch_dir(rows.sparkSession) as folder:
        distinct_df = materialize(distinct_df, "fingerprints", folder)
        edges = _find_spanning_edges(
            distinct_df.drop("n_rows"), max_distance, max_cell_size, folder
        )
        roots = find_connected_components(edges, folder).toDF("key", "root")
        clusters = distinct_df.join(roots, "key", "left").withColumn(
            "root", F.coalesce("root", "key")
        )
        return materialize(clusters, "fingerprint-groups")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_cell_size: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are connected when their Hamming distance is at most ``max_distance``.
    ``component_id`` is the minimum ID in the connected component, and is null only if all of its
    IDs are null. Null and empty texts have fingerprint 0, which is matched like any other.

    Duplicate rows are preserved, and sharing an ID does not connect rows. Other columns are
    ignored, and empty input produces an empty result.
    """
    rows = materialize(_fingerprint_documents(docs, shingle_words), "fingerprints")
    clusters = cluster_fingerprints(rows, max_distance, max_cell_size).drop("key")
    joined = salted_join(rows, clusters, "fingerprint", "n_rows", F.col("key"))
    return joined.select(
        "key.doc_id", "fingerprint", F.col("root.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_cell_size: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicates` component.

    The row with the minimum ID is kept, with nulls ordered last. Duplicate rows are reduced to one.
    """
    rows = _fingerprint_documents(docs, shingle_words)
    clusters = cluster_fingerprints(rows, max_distance, max_cell_size)
    key_col = unique_column_name(docs, "key")
    root_keys = clusters.filter("key = root").select(F.col("key").alias(key_col))
    # Matching the join key types lets the join reuse the deduplication shuffle.
    keyed_docs = docs.withColumn(
        key_col, document_key().cast(get_column_type(root_keys, key_col))
    )
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(root_keys, key_col, "left_semi")
        .drop(key_col)
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    require_columns(docs, ["doc_id", "text"])
    return docs.select(
        document_key().alias("key"), fingerprint(shingle_words).alias("fingerprint")
    )


def _compute_fingerprints(texts: pa.Array, size: int) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - size + 1, np.minimum(n_words, 1))
    starts = concat_ranges(words.offsets[:-1], n_shingles)
    ends = starts + np.repeat(np.minimum(n_words, size), n_shingles)

    text_bytes = utf8_view(Words(words.values, words.offsets[[0, -1]]).joined())[
        0
    ].tobytes()
    byte_offsets = words.byte_starts()
    digest = xxhash.xxh64_intdigest
    bounds = zip(
        memoryview(byte_offsets[starts]),
        memoryview(byte_offsets[ends] - 1),
        strict=True,
    )
    hashes = np.fromiter(
        (digest(text_bytes[a:b], _SEED) for a, b in bounds), np.uint64, len(starts)
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    has_shingles = n_shingles > 0
    shingle_offsets = lengths_to_offsets(n_shingles[has_shingles])[:-1]
    for bit in range(64):
        votes = np.add.reduceat((hashes >> bit) & 1, shingle_offsets)
        fingerprints[has_shingles] |= (2 * votes > n_shingles[has_shingles]).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))


def _build_bucket_masks(
    n_fingerprints: int, max_distance: int, max_cell_size: int
) -> list[int]:
    """Build bitmasks so that any two fingerprints within ``max_distance`` match under at least one.

    The bits are split into bands, of which at most ``max_distance`` can differ. Larger inputs use
    more bands and therefore wider masks, which keeps the typical bucket small.
    """
    n_matching = 1
    while (
        n_fingerprints >> 64 * n_matching // (max_distance + n_matching)
        > max_cell_size // 2
    ):
        n_matching += 1
    bands = np.array_split(np.int64(1) << np.arange(64), max_distance + n_matching)
    return [
        int(np.concatenate(selected).sum())
        for selected in combinations(bands, n_matching)
    ]


def _find_spanning_edges(
    rows: DataFrame, max_distance: int, max_size: int, folder: str
) -> DataFrame:
    """Return edges between keys that give the same components as all near-duplicate pairs would.

    Each fingerprint is replicated into one bucket per ``mask``, keyed by that mask and the masked
    bits (``pattern``).
    """
    masks = F.lit(_build_bucket_masks(rows.count(), max_distance, max_size)).cast(
        "array<long>"
    )
    rows = rows.withColumn("mask", F.explode(masks))
    rows = rows.withColumn("pattern", F.col("fingerprint").bitwiseAND(F.col("mask")))
    oversized_buckets = rows.groupBy(_CELL).count().filter(F.col("count") > max_size)
    oversized_buckets = materialize(
        oversized_buckets.drop("count"), "crowded-cells", folder
    )

    unsplit_rows = rows.withColumns({"block": F.lit(0), "partner": F.lit(0)})
    if oversized_buckets.isEmpty():
        return _links(unsplit_rows, max_distance)

    skewed_rows = rows.join(oversized_buckets, _CELL, "left_semi")
    block_size = max_size // 2
    blocks = _assign_blocks(skewed_rows, max_size).withColumn("partner", F.col("block"))
    cells = unsplit_rows.join(oversized_buckets, _CELL, "left_anti").unionByName(blocks)
    roots = find_connected_components(_links(cells, max_distance), folder).toDF(
        "key", "root"
    )
    members = _assign_blocks(
        _flag_outside_largest_component(skewed_rows, roots, folder),
        block_size,
        F.col("stray"),
    )
    return roots.union(
        _links(_build_candidate_block_pairs(members, max_distance), max_distance)
    )


def _assign_blocks(skewed_rows: DataFrame, size: int, *sort_cols: Column) -> DataFrame:
    """Split each bucket into numbered blocks, ordered by ``sort_cols`` and then Gray rank.

    These blocks form the top level of the index.
    """
    ranked = with_sorted_position(
        skewed_rows, [*sort_cols, gray_rank(F.col("fingerprint"))], _CELL
    )
    return ranked.select(
        *skewed_rows.columns, F.floor(F.col("pos") / size).alias("block")
    )


def _flag_outside_largest_component(
    skewed_rows: DataFrame, roots: DataFrame, folder: str
) -> DataFrame:
    """Add a ``stray`` flag for outliers: fingerprints outside their bucket's largest component."""
    labeled = skewed_rows.join(roots, "key", "left").withColumn(
        "root", F.coalesce("root", "key")
    )
    sizes = labeled.groupBy(*_CELL, "root").count()
    largest = sizes.groupBy(_CELL).agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )
    labeled = labeled.join(materialize(largest, "largest-groups", folder), _CELL)
    return labeled.select(
        *skewed_rows.columns, (F.col("root") != F.col("largest")).alias("stray")
    )


def _build_candidate_block_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    """Replicate fingerprints into the block pairs that could still merge two components.

    At least one block in each pair must contain an outlier (``stray``). A fingerprint is paired
    with a block only if it is within ``max_distance`` on the bits that are constant in that block.
    """
    bits = F.col("fingerprint")
    has_outlier = F.col("has_stray")
    blocks = members.groupBy(*_CELL, F.col("block").alias("met")).agg(
        F.bit_and(bits).alias("in_all"),
        F.bit_or(bits).alias("in_any"),
        F.bool_or("stray").alias("has_stray"),
    )

    def pair_blocks(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.select(*_CELL, F.col("met").alias("block")).join(right, _CELL)

    outlier_blocks = blocks.filter(has_outlier)
    block_pairs = pair_blocks(blocks, outlier_blocks).union(
        pair_blocks(outlier_blocks, blocks.filter(~has_outlier))
    )
    min_distance = F.expr(
        "bit_count((in_all & ~fingerprint) | (fingerprint & ~in_any))"
    )
    pair_cols = F.least("block", "met").alias("block"), F.greatest(
        "block", "met"
    ).alias("partner")
    candidates = members.join(block_pairs, [*_CELL, "block"]).filter(
        min_distance <= max_distance
    )
    return candidates.select("key", bits, *_CELL, *pair_cols)


def _links(cells: DataFrame, max_distance: int) -> DataFrame:
    """Within each bucket, emit an edge from every non-root key to its component's minimum key."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bucket_sizes in _align_batches_to_buckets(batches):
            fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
            labels = find_linked_components(fingerprints, bucket_sizes, max_distance)
            keys = pa.table({"key": batch["key"]}).flatten()
            key_order = pc.sort_indices(
                keys, [(x, "ascending") for x in keys.column_names]
            ).to_numpy()
            _, first_indices, inverse = np.unique(
                labels[key_order], return_index=True, return_inverse=True
            )
            root_indices = key_order[first_indices[inverse]]
            endpoints = (
                batch["key"].take(indices[key_order != root_indices])
                for indices in (key_order, root_indices)
            )
            yield pa.record_batch(list(endpoints), ["key", "head"])

    key_type = get_column_type(cells, "key")
    return (
        cells.repartition(*_BOUNDED_CELL)
        .sortWithinPartitions(*_BOUNDED_CELL, gray_rank(F.col("fingerprint")))
        .mapInArrow(find_edges, f"key {key_type}, head {key_type}")
    )


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to bucket boundaries and yield each with its bucket sizes."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        key_changed = np.any([np.diff(batch[name]) for name in _BOUNDED_CELL], axis=0)
        starts = np.append(0, np.flatnonzero(key_changed) + 1)
        if starts[-1]:
            yield batch[: starts[-1]], np.diff(starts)
        pending = [batch[starts[-1] :]]
    yield from ((batch, np.array([len(batch)])) for batch in pending)

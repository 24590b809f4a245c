"""Byte-level language model scoring with prediction by partial matching (PPM).

Each text is ASCII-lowercased, split into words, rejoined with single spaces and terminated by an
end-of-text symbol. Each symbol is predicted from the longest context seen in training. If the symbol
never followed that context, an escape is coded, with a count equal to the context's number of distinct
symbols (method C). The model then backs off to the next shorter context, excluding those symbols.

The trie is counted over all training texts and stored as tables, so it need not fit on one machine.
A node's key is a 1 followed by the bytes on its path. Below the maximum order, a symbol is counted
once per longer context in which it was new (update exclusion), matching sequential training.
"""

import functools
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlab.llm.frames import materialize, valid_utf8_text
from txnlab.llm.model_tables import MAX_BROADCAST_ROWS, Table, look_up, map_with_tables
from txnlab.llm.texts import (
    BYTES_AT_ONCE,
    Words,
    segment_sums,
    rebatch_by_bytes,
    split_words,
    utf8_view,
)
from txnlab.schemas import require_columns
from txnlab.sources import filesystem
from txnlab.sources.workspace import new_temp_path, scratch_dir

ORDER = 5
MAX_ORDER = 6

# This byte never occurs in UTF-8. It marks the end of a text and pads the context before its start.
_BOUNDARY = 0xFF
_N_SYMBOLS = 256

# Log probabilities are summed as integer multiples of this, so sums do not depend on batching.
_UNIT = 2.0**-30

# A task flushes its partial counts to Spark once it holds more than this many keys.
_MAX_TALLIED = 2**21

_TABLES = ("symbols", "contexts", "words")


class PpmModel(NamedTuple):
    """A trie of byte contexts, plus word counts from the same texts as a unigram baseline."""

    tables: Mapping[str, DataFrame]
    order: int
    n_texts: int
    n_tokens: int  # Words, plus one end-of-text token per text.
    n_types: int  # Distinct tokens.


def train_ppm(
    docs: DataFrame, order: int = ORDER, model_dir: str | None = None
) -> PpmModel:
    """Train on the full ``text`` of every row, including duplicates, and save to a new ``model_dir``.

    ``order`` is the maximum context length in bytes. Empty input yields a uniform distribution.
    """
    require_columns(docs, ["text"])
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}, not {order}")
    spark = docs.sparkSession
    model_dir = model_dir or new_temp_path(spark, "ppm")

    with scratch_dir(spark) as folder:
        counts = materialize(_count_paths_and_words(docs, order), "counts", folder)
        paths, words = (
            counts.filter(condition).drop("is_word")
            for condition in ("NOT is_word", "is_word")
        )
        for name, table in zip(
            _TABLES, (*_build_trie(paths, order, folder), words), strict=True
        ):
            table.write.parquet(f"{model_dir}/{name}")
        is_end_of_text = ~F.col("is_word") & (
            F.col("key").bitwiseAND(0xFF) == _BOUNDARY
        )
        n_texts, n_words, n_word_types = (
            total or 0
            for total in counts.agg(
                F.sum(F.when(is_end_of_text, F.col("count"))),
                F.sum(F.when(F.col("is_word"), F.col("count"))),
                F.count_if("is_word"),
            ).first()
        )
    corpus_stats = {"n_texts": n_texts, "n_tokens": n_words + n_texts}
    corpus_stats["n_types"] = n_word_types + min(n_texts, 1)
    filesystem.write_json(
        spark, f"{model_dir}/model.json", {"order": order, **corpus_stats}
    )
    return load_ppm(spark, model_dir)


def load_ppm(spark: SparkSession, model_dir: str) -> PpmModel:
    """Load a model saved by :func:`train_ppm`."""
    metadata = filesystem.read_json(spark, f"{model_dir}/model.json")
    if metadata is None:
        raise FileNotFoundError(f"there is no finished model in {model_dir}")
    tables = {name: spark.read.parquet(f"{model_dir}/{name}") for name in _TABLES}
    return PpmModel(tables, **metadata)


def score_documents(
    docs: DataFrame, model: PpmModel, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return ``doc_id``, ``score`` (the text's log10 probability) and ``bits_per_byte`` for each row.

    Also returns ``n_tokens`` (words plus end-of-text), ``n_known`` (tokens seen in training) and
    ``base_score``, the log10 probability under a unigram model with add-0.5 smoothing.

    A null or empty text is scored as just the end-of-text symbol. Rows are scored independently, so
    duplicate rows and identical texts get equal scores. IDs may be null, other columns are ignored,
    and empty input yields empty output.
    """
    require_columns(docs, ["doc_id", "text"])
    return map_with_tables(
        docs,
        model.tables,
        functools.partial(_find_missing_keys, order=model.order),
        functools.partial(_score_batch, model=model._replace(tables={})),
        "n_tokens long, n_known long, base_score double, score double, bits_per_byte double",
        max_broadcast_rows,
    )


def _split_lowercase_words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts))


def _iter_path_keys(
    words: Words, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of path keys (each symbol with its context) and per-text offsets."""
    data, offsets = utf8_view(words.joined())
    stream = np.insert(data, np.repeat(offsets[1:], order + 1), _BOUNDARY)
    stream = np.pad(stream, (7, 0), constant_values=_BOUNDARY)
    byte_windows = np.ndarray(len(stream) - 7, ">i8", stream, strides=(1,))

    # The first boundary byte after a text is its end-of-text symbol; the rest are context padding.
    ends = offsets[1:] + (order + 1) * np.arange(len(offsets) - 1)
    is_symbol = np.ones(len(byte_windows), bool)
    is_symbol[ends[:, None] + np.arange(1, order + 1)] = False
    offsets = offsets + np.arange(len(offsets))
    for start in range(0, len(byte_windows), 2 * BYTES_AT_ONCE):
        chunk = slice(start, start + 2 * BYTES_AT_ONCE)
        keys = _suffix_keys(
            byte_windows[chunk].astype(np.int64)[is_symbol[chunk]], order + 1
        )
        yield keys, offsets.clip(0, len(keys))
        offsets = offsets - len(keys)


def _suffix_keys(keys: np.ndarray, length: int) -> np.ndarray:
    """Return the key for the last ``length`` bytes of each path."""
    return keys & 256**length - 1 | 256**length


class _KeyCounter:
    """Counts keys within one task."""

    def __init__(self):
        self._keys = np.empty(0, np.int64)
        self._counts = np.empty(0, np.int64)

    def __len__(self) -> int:
        return len(self._keys)

    def add(self, keys: np.ndarray) -> None:
        keys, counts = np.unique(keys, return_counts=True)
        indices = np.searchsorted(self._keys, keys)
        exists = indices < len(self)
        exists[exists] = self._keys[indices[exists]] == keys[exists]
        self._counts[indices[exists]] += counts[exists]
        self._keys = np.insert(self._keys, indices[~exists], keys[~exists])
        self._counts = np.insert(self._counts, indices[~exists], counts[~exists])

    def rows(self, is_word: bool) -> pa.RecordBatch:
        word_flags = np.full(len(self), is_word)
        return pa.record_batch(
            {"is_word": word_flags, "key": self._keys, "count": self._counts}
        )


def _count_paths_and_words(docs: DataFrame, order: int) -> DataFrame:
    """Count occurrences of each full-length trie path and of each word, keyed by its 64-bit hash."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path_counts = _KeyCounter()
        word_counts = _KeyCounter()
        for batch in rebatch_by_bytes(batches):
            words = _split_lowercase_words(batch["text"])
            word_counts.add(words.hashes().view(np.int64))
            for keys, _ in _iter_path_keys(words, order):
                path_counts.add(keys)
                if len(path_counts) + len(word_counts) > _MAX_TALLIED:
                    yield from (
                        path_counts.rows(is_word=False),
                        word_counts.rows(is_word=True),
                    )
                    path_counts = _KeyCounter()
                    word_counts = _KeyCounter()
        yield from (path_counts.rows(is_word=False), word_counts.rows(is_word=True))

    return (
        docs.select(valid_utf8_text().alias("text"))
        .mapInArrow(count_partition, "is_word boolean, key long, count long")
        .groupBy("is_word", "key")
        .agg(F.sum("count").alias("count"))
    )


def _build_trie(
    paths: DataFrame, order: int, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Build the trie's ``symbols`` table of counts and ``contexts`` table of totals.

    A context's ``excluded`` is the total count of its symbols in the next shorter context. A node has
    at most 256 children and 256 one-byte left extensions, so every group below stays small.
    """
    length_markers = F.explode(
        F.lit([256**length for length in range(1, order + 2)]).cast("array<long>")
    )
    marker, key = F.col("lead"), F.col("key")
    nodes = paths.select("key", length_markers.alias("lead")).withColumn(
        "key", key % marker + marker
    )
    suffix_key = key % F.shiftright(marker, 8) + F.shiftright(marker, 8)
    n_extensions = F.count("*").over(Window.partitionBy("shorter"))
    nodes = (
        nodes.distinct()
        .select("key", suffix_key.alias("shorter"))
        .withColumn("n_forms", n_extensions)
    )
    nodes = materialize(nodes, "nodes", folder)

    lower_order_counts = (
        nodes.filter("shorter > 1").select("shorter", "n_forms").distinct()
    )
    symbols = paths.union(lower_order_counts)
    combined = symbols.unionByName(
        nodes.select("key", "n_forms"), allowMissingColumns=True
    )
    contexts = combined.groupBy(F.shiftright(key, 8).alias("key")).agg(
        F.sum("count").alias("total"),
        F.count("count").cast("short").alias("n_symbols"),
        F.sum("n_forms").cast("int").alias("excluded"),
    )
    return symbols, contexts


def _log_probabilities(
    paths: np.ndarray, tables: Mapping[str, Table], order: int
) -> np.ndarray:
    """Return the log10 probability of each path's last byte, backing off from its longest context."""
    log_probs = np.zeros(len(paths))
    pending = np.argsort(paths)
    excluded = n_symbols = np.zeros(len(paths), np.int64)
    for length in range(order + 1, 0, -1):
        keys = _suffix_keys(paths[pending], length)
        (count,) = look_up(tables["symbols"], keys, "count")
        total, n_symbols, next_excluded = look_up(
            tables["contexts"], keys >> 8, "total", "n_symbols", "excluded"
        )
        # An unseen context has all-zero counts, so escaping from it costs nothing.
        numerator = np.maximum(np.where(count > 0, count, n_symbols), 1)
        log_probs[pending] += np.log10(
            numerator / np.maximum(total - excluded + n_symbols, 1)
        )
        escaped = count == 0
        pending = pending[escaped]
        excluded = next_excluded[escaped]
        n_symbols = n_symbols[escaped]
    log_probs[pending] -= np.log10(_N_SYMBOLS - n_symbols)
    return log_probs


def _score_batch(
    texts: pa.Array, tables: Mapping[str, Table], model: PpmModel
) -> dict[str, np.ndarray]:
    def to_fixed_point(log_probs: np.ndarray) -> np.ndarray:
        return np.rint(log_probs / _UNIT).astype(np.int64)

    def score_unigrams(counts: np.ndarray) -> np.ndarray:
        return to_fixed_point(
            np.log10((counts + 0.5) / (model.n_tokens + 0.5 * (model.n_types + 1)))
        )

    words = _split_lowercase_words(texts)
    score_units, n_symbols = np.zeros((2, len(texts)), np.int64)
    for keys, offsets in _iter_path_keys(words, model.order):
        encoded = pa.array(keys).dictionary_encode()
        path_units = to_fixed_point(
            _log_probabilities(encoded.dictionary.to_numpy(), tables, model.order)
        )
        score_units += segment_sums(path_units.take(encoded.indices), offsets)
        n_symbols += np.diff(offsets)

    hashes, inverse = np.unique(words.hashes().view(np.int64), return_inverse=True)
    (counts,) = look_up(tables["words"], hashes, "count")
    base_units = segment_sums(
        score_unigrams(counts)[inverse], words.offsets
    ) + score_unigrams(model.n_texts)
    return {
        "n_tokens": np.diff(words.offsets) + 1,
        "n_known": segment_sums((counts > 0)[inverse], words.offsets)
        + min(model.n_texts, 1),
        "base_score": base_units * _UNIT,
        "score": score_units * _UNIT,
        "bits_per_byte": score_units * _UNIT / np.log10(0.5) / n_symbols,
    }


def _find_missing_keys(
    texts: pa.Array, tables: Mapping[str, Table], order: int
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield ``(table name, keys)`` for keys that scoring may need but are missing from ``tables``.

    A path already in the ``symbols`` table cannot escape, so its suffixes are not requested.
    """

    def filter_missing(table_name: str, keys: np.ndarray, column: str) -> np.ndarray:
        keys = np.sort(pc.unique(keys))
        return keys[look_up(tables[table_name], keys, column)[0] == 0]

    words = _split_lowercase_words(texts)
    yield "words", filter_missing("words", words.hashes().view(np.int64), "count")
    for keys, _ in _iter_path_keys(words, order):
        keys = pc.unique(keys).to_numpy()
        for length in range(order + 1, 0, -1):
            yield "contexts", filter_missing(
                "contexts", _suffix_keys(keys, length) >> 8, "total"
            )
            keys = filter_missing("symbols", _suffix_keys(keys, length), "count")
            yield "symbols", keys

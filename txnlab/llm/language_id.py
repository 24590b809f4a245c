"""Language identification for documents that may mix several languages.

Each language is modelled as a distribution over the byte n-grams of words. A document is split into
spans of a few words, each assumed to be in one language, and expectation-maximisation (EM) estimates
the mixture weights. Languages are added greedily while the log-likelihood gain exceeds a penalty.
A uniform background distribution accounts for text that matches no trained language.
"""

import functools
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlab.llm.frames import map_texts, valid_utf8_text, with_struct_fields
from txnlab.llm.texts import (
    BYTES_AT_ONCE,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_bytes,
    split_words,
    utf8_view,
)
from txnlab.schemas import require_columns

UNDETERMINED = "und"

# Each additional language must raise a document's log-likelihood by this plus log(n_spans) / 2.
LANGUAGE_PENALTY = 10.0

MIN_SCORE = 0.5

_MAX_NGRAM_LENGTH = 4
_SMOOTHING = 0.1
_SPAN_WORDS = 4
_EM_ROUNDS = 12

# Cap on how far a language's log-likelihood can fall below the best on a single span.
_MAX_EVIDENCE = 30.0

# N-grams are hashed into buckets. More languages means fewer buckets, capping the model at 32 MB.
_MAX_BUCKET_BITS = 18
_MODEL_BITS = 23

_RESULT_SCHEMA = "struct<lang_pred:string,score:double,languages:array<struct<lang:string,share:double>>>"


class LanguageModel(NamedTuple):
    """Log-likelihood ratios against a uniform distribution, per language and n-gram bucket."""

    languages: list[str]
    log_ratios: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train on the n-grams in the full ``text`` of rows with a ``lang``, including duplicates."""
    require_columns(docs, ["text", "lang"])
    labelled = docs.select(
        F.col("lang").cast("string"), valid_utf8_text().alias("text")
    )
    labelled = labelled.filter(F.col("lang") != UNDETERMINED)
    n_languages = labelled.select("lang").distinct().count()
    bucket_bits = min(_MAX_BUCKET_BITS, _MODEL_BITS - (n_languages - 1).bit_length())
    if bucket_bits < 8:
        raise ValueError(
            f"lang has {n_languages} different values, which cannot all be languages"
        )

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(2**bucket_bits, np.int64))
        for batch in rebatch_by_bytes(batches):
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                totals[lang.as_py()] += _count_ngrams(texts, bucket_bits)
        for lang, counts in totals.items():
            nonzero_buckets = np.flatnonzero(counts)
            columns = [
                pa.repeat(lang, len(nonzero_buckets)),
                nonzero_buckets,
                counts[nonzero_buckets],
            ]
            yield pa.record_batch(columns, ["lang", "bucket", "n"])

    table = (
        labelled.mapInArrow(count_partition_ngrams, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = table["lang"].unique().sort()
    counts = np.full((len(languages), 2**bucket_bits), _SMOOTHING)
    counts[pc.index_in(table["lang"], languages), table["bucket"]] += table["n"]
    log_ratios = np.log(counts / counts.mean(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel(languages.to_pylist(), log_ratios)


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = LANGUAGE_PENALTY
) -> DataFrame:
    """Add ``languages`` with their shares, the dominant language as ``lang_pred``, and ``score``.

    The score is the dominant language's share of the text times its classification confidence. Text
    that matches no trained language is listed as ``und`` and lowers the score. Ties are broken by
    language name. If the text is null or has no letters, or the model has no languages, the result
    is ``und`` with score 0. Only ``text`` is read, so duplicate rows get identical results. Other
    columns are unchanged.
    """
    return with_struct_fields(docs, _language_prediction_column(docs, model, penalty))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose dominant language scores at least ``min_score``.

    This drops texts with no letters, in unknown languages or evenly split across many languages.
    If the model has no languages, nothing can be scored and all rows are kept.
    """
    if not model.languages:
        return docs
    return docs.filter(
        _language_prediction_column(docs, model, LANGUAGE_PENALTY)["score"] >= min_score
    )


def _language_prediction_column(
    docs: DataFrame, model: LanguageModel, penalty: float
) -> Column:
    require_columns(docs, ["text"])
    names = model.languages
    broadcast = docs.sparkSession.sparkContext.broadcast(model.log_ratios)

    def create_predictor() -> functools.partial:
        # Append a zero-weight bucket for n-grams that extend past the end of their word.
        log_ratios = np.pad(broadcast.value, ((0, 0), (0, 1)))
        return functools.partial(
            _identify_batch, names=names, log_ratios=log_ratios, penalty=penalty
        )

    return map_texts(
        create_predictor, _RESULT_SCHEMA, BYTES_AT_ONCE // max(len(names) // 16, 1)
    )


def _hash_word_ngrams(
    words: pa.Array, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the n-grams starting at each byte of the normalized words into buckets.

    Returns the buckets (one row per n-gram length), word byte offsets and a mask of the words that
    contain a letter.
    """
    letters = pc.utf8_lower(words.cast(pa.string()))
    has_letter = pc.utf8_is_alpha(letters)
    needs_cleaning = pc.invert(has_letter)
    cleaned = pc.replace_substring_regex(
        letters.filter(needs_cleaning), r"[^\pL\pM]+", " "
    )
    cleaned = pc.ascii_trim_whitespace(cleaned)
    letters = pc.replace_with_mask(letters, needs_cleaning, cleaned)
    has_letter = pc.replace_with_mask(
        has_letter, needs_cleaning, pc.match_substring_regex(cleaned, r"\pL")
    )

    data, offsets = utf8_view(pc.binary_join_element_wise("", letters, "", " "))
    padded = np.pad(data, (0, _MAX_NGRAM_LENGTH)).astype(np.uint32)
    ngrams = np.zeros(len(data), np.uint32)
    buckets = np.empty((_MAX_NGRAM_LENGTH, len(data)), np.intp)
    for i in range(_MAX_NGRAM_LENGTH):
        ngrams = ngrams << 8 | padded[i : i + len(data)]
        buckets[i] = ngrams * np.uint32(0x9E3779B1) >> 32 - bucket_bits
        for end_offset in range(1, i + 1):
            buckets[i, np.maximum(offsets[1:] - end_offset, offsets[:-1])] = (
                2**bucket_bits
            )
    return buckets, offsets, has_letter.to_numpy(zero_copy_only=False)


def _count_ngrams(texts: pa.Array, bucket_bits: int) -> np.ndarray:
    vocab, word_ids = split_words(texts).distinct()
    buckets, offsets, has_letter = _hash_word_ngrams(vocab, bucket_bits)
    weights = np.repeat(np.bincount(word_ids) * has_letter, np.diff(offsets)).astype(
        float
    )
    return sum(
        np.bincount(row, weights, 2**bucket_bits + 1)[:-1] for row in buckets
    ).astype(np.int64)


def _score_spans(
    texts: pa.Array, log_ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score each span against every language and the background distribution.

    Returns the log-likelihood ratios, bytes per span and spans per text.
    """
    words = split_words(texts)
    vocab, word_ids = words.distinct()
    buckets, offsets, has_letter = _hash_word_ngrams(
        vocab, log_ratios.shape[1].bit_length() - 1
    )
    is_valid = has_letter[word_ids]
    word_ids = word_ids[is_valid].astype(np.intp)
    word_offsets = lengths_to_offsets(is_valid)[words.offsets]
    n_spans = -(-np.diff(word_offsets) // _SPAN_WORDS)
    starts = np.repeat(word_offsets[:-1], n_spans) + _SPAN_WORDS * concat_ranges(
        0, n_spans
    )

    span_scores = np.zeros((len(log_ratios) + 1, len(starts)))
    for i, lang_log_ratios in enumerate(log_ratios):
        # Average rather than sum across lengths, since overlapping n-grams are highly correlated.
        word_scores = np.add.reduceat(
            lang_log_ratios.take(buckets).mean(axis=0), offsets[:-1]
        )
        span_scores[i] = np.add.reduceat(word_scores.take(word_ids), starts)
    return (
        span_scores,
        np.add.reduceat(np.diff(offsets).take(word_ids) - 1, starts),
        n_spans,
    )


def _fit_mixtures(
    likelihoods: np.ndarray, n_spans: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run vectorized EM over all documents, restricting each to its ``allowed`` languages.

    Returns the mixture weights, per-document log-likelihoods and per-span responsibilities.
    """
    starts = lengths_to_offsets(n_spans)[:-1]
    weights = allowed / allowed.sum(axis=0)
    for _ in range(_EM_ROUNDS if (allowed.sum(axis=0) > 1).any() else 1):
        responsibilities = likelihoods * np.repeat(weights, n_spans, axis=1)
        marginals = responsibilities.sum(axis=0)
        responsibilities /= marginals
        weights = np.add.reduceat(responsibilities, starts, axis=1) / n_spans
    return weights, np.add.reduceat(np.log(marginals), starts), responsibilities


def _select_mixtures(
    span_scores: np.ndarray, n_spans: np.ndarray, penalty: float
) -> np.ndarray:
    """Select each document's languages by penalised likelihood and return span responsibilities.

    Languages are tried in descending order of their weight in the full mixture.
    """
    likelihoods = np.exp(
        np.maximum(span_scores - span_scores.max(axis=0), -_MAX_EVIDENCE)
    )
    weights = _fit_mixtures(
        likelihoods, n_spans, np.ones((len(span_scores), len(n_spans)))
    )[0]
    ranks = np.argsort(np.argsort(-weights, axis=0, stable=True), axis=0)

    best_responsibilities = np.zeros_like(likelihoods)
    best_scores = np.full(len(n_spans), -np.inf)
    active_docs = np.arange(len(n_spans))
    starts = lengths_to_offsets(n_spans)[:-1]
    for n_languages in range(1, len(span_scores) + 1):
        lengths = n_spans[active_docs]
        spans = concat_ranges(starts[active_docs], lengths)
        allowed = ranks[:, active_docs] < n_languages
        _, scores, responsibilities = _fit_mixtures(
            likelihoods.take(spans, axis=1), lengths, allowed
        )
        scores -= n_languages * (penalty + np.log(lengths) / 2)
        improved = scores > best_scores[active_docs]
        span_mask = np.repeat(improved, lengths)
        best_responsibilities[:, spans[span_mask]] = responsibilities[:, span_mask]
        active_docs = active_docs[improved]
        best_scores[active_docs] = scores[improved]
        if not len(active_docs):
            break
    return best_responsibilities


def _identify_batch(
    texts: pa.Array, names: list[str], log_ratios: np.ndarray, penalty: float
) -> pa.Array:
    span_scores, n_bytes, n_spans = _score_spans(texts, log_ratios)
    predictions = np.full(len(texts), len(names))
    scores = np.zeros(len(texts))
    shares = np.zeros((len(texts), len(span_scores)))

    rows = np.flatnonzero(n_spans)
    if names and len(rows):
        n_spans = n_spans[rows]
        sum_by_text = functools.partial(
            np.add.reduceat, indices=lengths_to_offsets(n_spans)[:-1], axis=-1
        )
        responsibilities = _select_mixtures(span_scores, n_spans, penalty)
        shares[rows] = (
            sum_by_text(responsibilities * n_bytes) / sum_by_text(n_bytes)
        ).T.clip(0, 1)
        known_shares = shares[rows, :-1]
        fallback = sum_by_text(span_scores[:-1]).argmax(axis=0)
        predictions[rows] = np.where(
            known_shares.any(axis=1), known_shares.argmax(axis=1), fallback
        )

        span_weights = responsibilities[
            np.repeat(predictions[rows], n_spans), np.arange(len(n_bytes))
        ]
        logits = sum_by_text(span_scores * span_weights)
        odds = np.exp(logits - logits.max(axis=0))
        confidence = odds[predictions[rows], np.arange(len(rows))] / odds.sum(axis=0)
        scores[rows] = shares[rows, predictions[rows]] * confidence

    labels = pa.array([*names, UNDETERMINED])
    order = np.argsort(-shares, axis=1, stable=True)
    shares = np.take_along_axis(shares, order, axis=1)
    components = pa.record_batch(
        {"lang": labels.take(order[shares > 0]), "share": shares[shares > 0]}
    )
    offsets = lengths_to_offsets(np.count_nonzero(shares, axis=1))
    mixtures = pa.ListArray.from_arrays(offsets, components.to_struct_array())
    columns = {
        "lang_pred": labels.take(predictions),
        "score": scores,
        "languages": mixtures,
    }
    return pa.record_batch(columns).to_struct_array()

"""Token counting with a SentencePiece or ``tokenizers`` vocabulary. Token ids stay on the workers.

Texts are split into segments at boundaries that no token can span, then encoded in batches of equal
byte size. This spreads long texts across batches and lets repeated segments be encoded only once.
"""

import json
import os
from collections.abc import Callable, Sequence
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from txnlab.llm.frames import map_texts
from txnlab.llm.texts import BYTES_AT_ONCE, slice_by_bytes, segment_sums, utf8_view
from txnlab.schemas import require_columns

DEFAULT_TOKENIZER_FILE = "piece_bpe_32k.model"

# Prepended to non-initial segments, because tokenizers treat the start of a text specially.
_DUMMY_PREFIX = "a"

# Limits on the length and number of segments in the token count cache.
_MAX_CACHED_CHARS = 64
_MAX_CACHE_ENTRIES = 400_000

# Pre-tokenizers that end a token where whitespace begins.
_WORD_PRE_TOKENIZERS = {
    "ByteLevel",
    "Whitespace",
    "WhitespaceSplit",
    "BertPreTokenizer",
}

# Splitting is enabled only if it leaves the token count of this text unchanged.
_PROBE_TEXT = " It's  one, two.\nThree 45 (six)\n\n séven 語\r\n\tend <s> x. \n"


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, batch_bytes: int = BYTES_AT_ONCE
) -> DataFrame:
    """Add ``n_tokens``, the token count that the tokenizer library gives for the full ``text``.

    ``tokenizer_path`` is a local ``tokenizers`` ``.json`` or SentencePiece ``.model`` file, and
    defaults to the 32,000-piece model in ``$TOKENIZER_DIR``. BOS, EOS and padding tokens are not
    counted and nothing is truncated. Null or empty texts have 0 tokens. Rows are counted
    independently, so duplicates get equal counts. Other columns are unchanged.
    """
    require_columns(docs, ["text"])
    path = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    loaders = {".json": _load_tokenizers, ".model": _load_sentencepiece}
    if path.suffix not in loaders:
        raise ValueError(f"{path} is neither a .json nor a .model file")
    load = loaders[path.suffix]
    content = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    def create_counter() -> Callable[[pa.Array], pa.Array]:
        encode, delimiters = load(content.value)
        counter = _TokenCounter(encode, delimiters, batch_bytes)
        counts_match = counter(pa.array([_PROBE_TEXT])).to_pylist() == encode(
            [_PROBE_TEXT]
        )
        return counter if counts_match else _TokenCounter(encode, b"", batch_bytes)

    return docs.withColumn("n_tokens", map_texts(create_counter, "long", batch_bytes))


class _TokenCounter:
    """Counts tokens segment by segment, given a function that maps texts to token counts."""

    def __init__(self, encode: Callable, delimiters: bytes, batch_bytes: int):
        self._encode = encode
        self._cut_before = delimiters
        self._batch_bytes = batch_bytes
        self._lead_length = encode([_DUMMY_PREFIX])[0]
        self._known: dict[str, int] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        segments, offsets = _split_texts(texts, self._cut_before)
        lengths = np.zeros(len(segments), np.int64)
        lengths[offsets[:-1]] = self._encode(segments.take(offsets[:-1]).to_pylist())
        inner_indices = np.delete(np.arange(len(segments)), offsets[:-1])
        segments = segments.take(inner_indices)
        for batch in slice_by_bytes(segments, self._batch_bytes):
            lengths[inner_indices[batch]] = self._inner_lengths(segments[batch])
        return pa.array(segment_sums(lengths, offsets))

    def _inner_lengths(self, segments: pa.Array) -> np.ndarray:
        encoded = segments.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        lengths = np.fromiter(
            map(self._known.get, distinct, repeat(-1)), np.int64, len(distinct)
        )
        misses = np.flatnonzero(lengths < 0)
        lengths[misses] = self._encode(
            [_DUMMY_PREFIX + segment for segment in distinct[misses]]
        )
        lengths[misses] -= self._lead_length

        if len(self._known) > _MAX_CACHE_ENTRIES:
            self._known.clear()
        new_entries = zip(distinct[misses], lengths[misses].tolist(), strict=True)
        self._known.update(
            item for item in new_entries if len(item[0]) <= _MAX_CACHED_CHARS
        )
        return lengths[encoded.indices.to_numpy()]


def _split_texts(texts: pa.Array, delimiters: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each delimiter byte that follows a visible character.

    Returns the segments and each text's offset into them. An empty text yields one empty segment.
    """
    data, offsets = utf8_view(texts)
    is_delimiter = np.zeros(len(data) + 1, bool)
    for byte in delimiters:
        is_delimiter[:-1] |= data == byte
    is_delimiter[offsets] = False
    splits = np.flatnonzero(is_delimiter)
    last, second_last, third_last = (
        data.take(splits - lag, mode="clip") for lag in (1, 2, 3)
    )
    # These lead bytes cover all Unicode whitespace and SentencePiece's space marker.
    maybe_space = (second_last == 0xC2) | np.isin(third_last, (0xE1, 0xE2, 0xE3, 0xEF))
    splits = splits[(last > 0x20) & (last != 0x7F) & ~maybe_space]

    insert_at = np.searchsorted(splits, offsets)
    bounds = np.insert(splits, insert_at, offsets)
    segments = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
    )
    return segments, insert_at + np.arange(len(insert_at))


def _load_sentencepiece(content: bytes) -> tuple[Callable, bytes]:
    """Return a batch token-counting function and the bytes that are safe to split before."""
    model = SentencePieceProcessor(model_proto=content)

    def encode(texts: Sequence[str]) -> list[int]:
        return list(map(len, model.encode(texts, num_threads=1)))

    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    if any("▁" in piece.lstrip("▁") or "\n" in piece for piece in pieces):
        return encode, b""
    # Without byte fallback, a newline would merge with a preceding unknown character.
    return encode, b" \n" if "<0x0A>" in pieces else b" "


def _load_tokenizers(content: bytes) -> tuple[Callable, bytes]:
    """Return a batch token-counting function and the bytes that are safe to split before."""
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: Sequence[str]) -> list[int]:
        return list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    spec = json.loads(content)
    pre_tokenizer = spec["pre_tokenizer"] or {"type": None}
    splits_words = any(
        step["type"] in _WORD_PRE_TOKENIZERS and step.get("use_regex", True)
        for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    )
    consumes_whitespace = any(
        token["rstrip"] or any(map(str.isspace, token["content"]))
        for token in spec["added_tokens"]
    )
    return encode, b" \n" if splits_words and not consumes_whitespace else b""

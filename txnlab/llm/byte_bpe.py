"""Byte-level BPE as a tree reduction: halves are encoded independently and then merged.

Encodings form a monoid whose operation re-encodes the boundary. This relies on one invariant: a
token sequence is the encoding of its bytes if and only if the same holds for every adjacent pair.
So once re-encoding a window around the boundary preserves its outermost tokens, all pairs are valid
and nothing outside can change. Until then the window doubles, but never beyond the split word.
"""

import base64
import functools
import math
import os
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import accumulate, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlab.llm.frames import map_texts, with_struct_fields
from txnlab.llm.texts import BoundedCache
from txnlab.schemas import require_columns

DEFAULT_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern of byte-level vocabularies. Each matched word is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maximum leaf size, in characters when encoding and in tokens when decoding.
LEAF_SIZE = 1024

# No version of Unicode will ever assign this code point.
_UNASSIGNED = 0xFFFF


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load token ranks from a ``.tiktoken`` file, by default the 50k one in ``$TOKENIZER_DIR``."""
    content = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()
    entries = map(bytes.split, filter(None, content.splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode_documents(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    leaf_size: int = LEAF_SIZE,
    *,
    packed: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each ``text``, without truncation or special tokens.

    The ids are an array or, if ``packed``, little-endian unsigned 32-bit integers as trainers read
    them from disk. With ``decode``, the same worker adds ``decoded`` as in :func:`decode_documents`.

    ``leaf_size`` has no effect on the result. Null or empty text has no tokens. Rows are encoded
    independently, so duplicate rows get identical ids. Other columns are preserved.
    """
    require_columns(docs, ["text"])
    make_codec = _broadcast_codec(docs, ranks, pattern, leaf_size)

    def encode_batch(codec: TreeCodec, texts: pa.Array) -> pa.Array:
        encoded = list(map(codec.encode, texts.to_pylist()))
        id_arrays = [np.asarray(ids, "<i4") for ids in encoded]
        columns = {
            "token_ids": [ids.tobytes() for ids in id_arrays] if packed else id_arrays,
            "n_tokens": list(map(len, id_arrays)),
        }
        if decode:
            columns["decoded"] = list(map(codec.decode, encoded))
        return pa.record_batch(columns).to_struct_array()

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    schema += ", decoded binary" if decode else ""
    return with_struct_fields(
        docs, map_texts(lambda: functools.partial(encode_batch, make_codec()), schema)
    )


def decode_documents(
    df: DataFrame, ranks: Mapping[bytes, int], leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, preserving other columns.

    The output is binary because a partial encoding can end mid-character. An empty array decodes
    to empty bytes; a null array, or one with a null or unknown id, decodes to null.
    """
    require_columns(df, ["token_ids"])
    make_codec = _broadcast_codec(df, ranks, SPLIT_PATTERN, leaf_size)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = make_codec()

        def decode_row(ids: pa.ListScalar) -> bytes | None:
            try:
                return codec.decode(np.asarray(ids.values)) if ids.is_valid else None
            except KeyError:
                return None

        for batch in batches:
            yield pa.array(map(decode_row, batch), pa.binary(), size=len(batch))

    return df.withColumn("decoded", decode("token_ids"))


def _broadcast_codec(
    df: DataFrame, ranks: Mapping[bytes, int], pattern: str, leaf_size: int
) -> Callable[[], "TreeCodec"]:
    if leaf_size < 1 or any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("leaf_size must be at least 1, and every byte needs a token")
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(dict(ranks))
    return lambda: TreeCodec(broadcast_ranks.value, pattern, leaf_size)


def _make_pretokenizer(pattern: str) -> Callable[[str], list[str]]:
    """Build a pre-tokenizer that matches ``pattern`` the same way as tiktoken.

    ``regex`` may support a newer Unicode version. Its newest letters and digits are unassigned in
    tiktoken, so they are masked with an unassigned code point during splitting.
    """
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    assigned_chars = regex.sub(r"[\p{Cn}\p{Co}\p{Cs}]+", "", all_chars)
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    needs_mask = np.zeros(len(all_chars), bool)
    needs_mask[_code_points(bytes(probe.encode_ordinary(assigned_chars)).decode())] = (
        True
    )
    compiled = regex.compile(pattern)

    def pretokenize(text: str) -> list[str]:
        if text.isascii() or not needs_mask[code_points := _code_points(text)].any():
            return compiled.findall(text)
        masked = (
            np.where(needs_mask[code_points], _UNASSIGNED, code_points)
            .tobytes()
            .decode("utf-32-le")
        )
        return [
            text[match.start() : match.end()] for match in compiled.finditer(masked)
        ]

    return pretokenize


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class _PretokenizedText(NamedTuple):
    """The words matched by the split pattern in one text, with their starting character offsets."""

    words: list[str]
    starts: list[int]

    def word_at(self, offset: int) -> int:
        return bisect_right(self.starts, offset) - 1

    def part_of(self, word_idx: int, start: int, end: int) -> str:
        return self.words[word_idx][
            max(start - self.starts[word_idx], 0) : end - self.starts[word_idx]
        ]


class TreeCodec:
    """Per-task BPE encoder and decoder. Token ids are stored in arrays of 32-bit integers."""

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
        leaf_size: int = LEAF_SIZE,
    ):
        self._ranks, self._leaf_size = ranks, leaf_size
        self._tokens = {token_id: token for token, token_id in ranks.items()}
        self._find_words = _make_pretokenizer(pattern)
        # Short words that fit entirely in a leaf are encoded by tiktoken's native code and cached.
        word_encoder = tiktoken.Encoding(
            "", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        self._whole_words = BoundedCache(
            lambda word: array("i", word_encoder.encode_ordinary(word)).tobytes()
        )
        self._cut_words = BoundedCache(
            lambda part: merge_bytes(part.encode(), ranks).tobytes(), 2**22
        )

    def encode(self, text: str) -> array:
        """Encode text into token ids."""
        words = self._find_words(text)
        pretokenized = _PretokenizedText(words, [0, *accumulate(map(len, words))])
        return (
            self._subtree(pretokenized, 0, pretokenized.starts[-1])
            if pretokenized.starts[-1]
            else array("i")
        )

    def decode(self, ids: array | np.ndarray) -> bytes:
        """Decode token ids into bytes. Raises ``KeyError`` on an out-of-vocabulary id."""
        if len(ids) <= self._leaf_size:
            return b"".join(map(self._tokens.__getitem__, ids.tolist()))
        return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])

    def _subtree(self, pretokenized: _PretokenizedText, start: int, end: int) -> array:
        if end - start <= self._leaf_size:
            return array("i", b"".join(self._leaf(pretokenized, start, end)))
        # Splitting on whole leaves keeps long runs of one character aligned at most boundaries.
        n_leaves = math.ceil((end - start) / self._leaf_size)
        middle = start + n_leaves // 2 * self._leaf_size
        left = self._subtree(pretokenized, start, middle)
        right = self._subtree(pretokenized, middle, end)
        word_idx = pretokenized.word_at(middle)
        prefix = pretokenized.part_of(word_idx, start, middle)
        suffix = pretokenized.part_of(word_idx, middle, end)
        if not prefix:
            return left + right
        is_whole_word = len(prefix) + len(suffix) == len(pretokenized.words[word_idx])
        return self._join(left, right, prefix.encode(), suffix.encode(), is_whole_word)

    def _leaf(
        self, pretokenized: _PretokenizedText, start: int, end: int
    ) -> list[bytes]:
        def encode_boundary_word(word_idx: int) -> bytes:
            part = pretokenized.part_of(word_idx, start, end)
            is_whole_word = len(part) == len(pretokenized.words[word_idx])
            return (self._whole_words if is_whole_word else self._cut_words)[part]

        first = pretokenized.word_at(start)
        last = pretokenized.word_at(end - 1)
        inner = map(self._whole_words.__getitem__, pretokenized.words[first + 1 : last])
        return (
            [encode_boundary_word(first)]
            if first == last
            else [encode_boundary_word(first), *inner, encode_boundary_word(last)]
        )

    def _join(
        self,
        left: array,
        right: array,
        prefix: bytes,
        suffix: bytes,
        is_whole_word: bool,
    ) -> array:
        """Merge two encodings whose boundary splits a word into ``prefix`` and ``suffix``.

        A whole word that is in the vocabulary becomes one token, even if no merges produce it.
        """
        word_rank = self._ranks.get(prefix + suffix) if is_whole_word else None
        width = 2 if word_rank is None else len(prefix) + len(suffix)
        while True:
            n_left, left_bytes = self._reach(reversed(left), width, len(prefix))
            n_right, right_bytes = self._reach(right, width, len(suffix))
            window_data = prefix[-left_bytes:] + suffix[:right_bytes]
            window = (
                merge_bytes(window_data, self._ranks)
                if word_rank is None
                else array("i", [word_rank])
            )
            left_is_stable = left_bytes == len(prefix) or window[0] == left[-n_left]
            right_is_stable = (
                right_bytes == len(suffix) or window[-1] == right[n_right - 1]
            )
            if left_is_stable and right_is_stable:
                return left[:-n_left] + window + right[n_right:]
            width *= 2

    def _reach(
        self, ids: Iterable[int], max_tokens: int, max_bytes: int
    ) -> tuple[int, int]:
        """Return the token and byte counts of one side of a window, limited to the split word."""
        n_tokens = n_bytes = 0
        for token_id in islice(ids, max_tokens):
            n_tokens = n_tokens + 1
            n_bytes = n_bytes + len(self._tokens[token_id])
            if n_bytes == max_bytes:
                break
        return n_tokens, n_bytes


def merge_bytes(data: bytes, ranks: Mapping[bytes, int]) -> array:
    """Apply standard BPE: repeatedly merge the lowest-ranked adjacent pair, leftmost first."""
    get_rank, size = ranks.get, len(data)
    # ends[i] is the end offset of the token starting at byte i, or 0 once it has been merged away.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    pairs = ((get_rank(data[i : i + 2]), i, i + 2) for i in range(size - 1))
    heap = [pair for pair in pairs if pair[0] is not None]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        for low, high in ((prev_starts[start], end), (start, ends[end])):
            if (
                low >= 0
                and high <= size
                and (rank := get_rank(data[low:high])) is not None
            ):
                heappush(heap, (rank, low, high))
    return array("i", [get_rank(data[i : ends[i]]) for i in range(size) if ends[i]])

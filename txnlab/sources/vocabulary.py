"""Load a base model's tokenizer from ``tokenizer.json`` and apply it to Arrow batches."""

import functools
import json
import os
import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import cloudpickle
from tokenizers import Tokenizer

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

END_OF_TEXT = "<|endoftext|>"
CHATML_MARKERS = ("<|im_start|>", "<|im_end|>")

# Pre-tokenization regex for byte-level BPE. Whitespace is matched in bounded chunks because
# matching a million spaces at once overflows the regex engine's stack.
_PRE_TOKENIZE_PATTERN = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?>\s{1,256}(?!\S))+|\s"

# Encode batches in slices of about this size to limit worker memory use and improve locality.
_BATCH_BYTES = 2**20

Encoder = Tokenizer | tiktoken.Encoding


class Vocabulary(NamedTuple):
    """A tokenizer and its fastest equivalent encoder. The encoder can be broadcast."""

    tokenizer: Tokenizer
    encoder: Encoder

    def id_of(self, token: str) -> int:
        """Return the ID of a single token, such as a special token."""
        token_id = self.tokenizer.token_to_id(token)
        if token_id is None:
            raise ValueError(f"the vocabulary has no token {token!r}")
        return token_id


@functools.cache
def load_vocabulary(path: str, markers: tuple[str, ...] = ()) -> Vocabulary:
    """Load a tokenizer from a local file; executors receive it by broadcast.

    ``markers`` are registered as special tokens and assigned new IDs if not in the vocabulary.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens(list(markers))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return Vocabulary(
        tokenizer, _to_tiktoken_encoding(json.loads(tokenizer.to_str())) or tokenizer
    )


def default_vocabulary(markers: Sequence[str] = CHATML_MARKERS) -> Vocabulary:
    """Load the 50,257-token byte-level BPE vocabulary from ``$TOKENIZER_DIR``."""
    return load_vocabulary(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", tuple(markers)
    )


def tokenize_texts(
    encoder: Encoder, texts: pa.Array, max_length: int | None = None
) -> pa.StructArray:
    """Return each text's full token count (``n_tokens``) and first ``max_length`` ``input_ids``.

    No BOS, EOS or padding tokens are added. Null texts produce no tokens.
    """
    texts = texts.fill_null("")
    batch_size = max(len(texts) * _BATCH_BYTES // max(texts.nbytes, 1), 1)
    batches = []
    for offset in range(0, max(len(texts), 1), batch_size):
        ids = _encode_token_ids(encoder, texts.slice(offset, batch_size))
        input_ids = ids if max_length is None else pc.list_slice(ids, 0, max_length)
        batches.append(
            pa.record_batch({"n_tokens": ids.value_lengths(), "input_ids": input_ids})
        )
    return pa.concat_batches(batches).to_struct_array()


def _encode_token_ids(encoder: Encoder, texts: pa.Array) -> pa.ListArray:
    if isinstance(encoder, Tokenizer):
        encoded = encoder.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encoded], pa.list_(pa.int32()))

    def encode_line(line: str) -> list[int]:
        if "<" in line:
            return encoder.encode(line, allowed_special="all")
        return encoder.encode_ordinary(line)

    # Chat examples share most of their lines, so deduplicate lines before encoding.
    lines, first_line_indices = _split_into_lines(texts)
    line_dict = lines.dictionary_encode()
    encoded = list(
        map(encode_line, line_dict.dictionary.to_numpy(zero_copy_only=False))
    )
    ids = pa.array(encoded, pa.list_(pa.int32())).take(line_dict.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(first_line_indices), ids.values)


def _to_tiktoken_encoding(spec: dict) -> tiktoken.Encoding | None:
    """Convert a standard byte-level BPE tokenizer to tiktoken, which is several times faster.

    Returns ``None`` if the tokenizer is incompatible.
    """
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    is_compatible = (
        spec["normalizer"] is None
        and (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(model[option] for option in ("dropout", "end_of_word_suffix"))
        and not any(
            token[rule]
            for token in added_tokens
            for rule in ("lstrip", "rstrip", "single_word")
        )
        and all(
            "<" in token["content"] and "\n" not in token["content"]
            for token in added_tokens
        )
    )
    if not is_compatible:
        return None

    # The file maps printable non-space bytes to themselves and the rest to code points from U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    byte_decoder = {byte: byte for byte in printable} | dict(
        enumerate(non_printable, start=256)
    )
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    ids = [
        model["vocab"].get(token) for token in [*map(chr, byte_decoder), *merged_tokens]
    ]
    # tiktoken uses token IDs as merge ranks, so ID order must match the file's merge order.
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    tokens = (
        token.translate(byte_decoder).encode("latin-1")
        for token in [*map(chr, byte_decoder), *merged_tokens]
    )
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_PRE_TOKENIZE_PATTERN,
        mergeable_ranks=dict(zip(tokens, ids, strict=True)),
        special_tokens={token["content"]: token["id"] for token in added_tokens},
    )


def _split_into_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each newline that follows a printable, non-space ASCII character.

    No byte-level pre-token spans these boundaries. Returns the lines and the index of each text's
    first line.
    """
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]
    newlines = np.flatnonzero(data[1:] == ord("\n"))
    newlines = newlines[(data[newlines] >= ord("!")) & (data[newlines] <= ord("~"))] + 1
    line_offsets = np.sort(np.concatenate([text_offsets, newlines + text_offsets[0]]))
    lines = pa.LargeStringArray.from_buffers(
        len(line_offsets) - 1, pa.py_buffer(line_offsets), data_buffer
    )
    return lines, np.searchsorted(line_offsets, text_offsets)

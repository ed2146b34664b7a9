"""Batch tokenization of full texts using a ``tokenizers`` file.

Byte-level BPE never merges across the space before a word, and most words in a corpus repeat. For
these tokenizers, each distinct word in a batch is encoded only once, which produces the same token ids
several times faster. All other tokenizers fall back to the ``tokenizers`` library.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Maps UTF-8 texts to a flat array of token ids and each text's offsets into that array.
Encoder = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]

# Bytes that map to themselves in a byte-level vocabulary. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Covers the UTF-8 lead byte of every Unicode whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def resolve_tokenizer_path(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _is_plain_byte_bpe(spec: dict) -> bool:
    """Return whether the tokenizer is standard byte-level BPE, with no extra options and merges in token id order."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer["use_regex"]
    ):
        return False
    unsupported_options = [spec["normalizer"], pre_tokenizer["add_prefix_space"]]
    unsupported_options += [
        model[name]
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for token in spec["added_tokens"]:
        unsupported_options += [
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
            " " in token["content"],
        ]
    merged_ids = [model["vocab"]["".join(pair)] for pair in model["merges"]]
    return not any(unsupported_options) and merged_ids == sorted(merged_ids)


def _build_byte_bpe(spec: dict) -> tuple[tiktoken.Encoding, np.ndarray, np.ndarray]:
    """Build the encoding, each token's byte length, and a mask of bytes that always start a word after a space."""
    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_decoder = {
        0x100 + index: byte for index, byte in enumerate(non_printable_bytes)
    }
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    vocab = spec["model"]["vocab"].items()
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocab
        if token not in special_tokens
    }
    # The standard byte-level pre-tokenization regex, applied before merging.
    pattern = (
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    )
    encoding = tiktoken.Encoding(
        "byte_bpe",
        pat_str=pattern,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )

    token_lengths = np.zeros(encoding.n_vocab, np.int64)
    token_lengths[[*ranks.values(), *special_tokens.values()]] = [
        *map(len, ranks),
        *(len(token.encode()) for token in special_tokens),
    ]
    is_word_start = ~np.isin(
        np.arange(256),
        [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in special_tokens)],
    )
    return encoding, token_lengths, is_word_start


def _encode_distinct_words(
    texts: list[bytes],
    encoding: tiktoken.Encoding,
    token_lengths: np.ndarray,
    is_word_start: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == 0x20) & is_word_start[data[1:]]
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    dict_indices = words.indices.to_numpy()
    first_word_indices = np.searchsorted(word_offsets, text_offsets)

    # The dictionary is in first-seen order, so the new words from each text can be encoded as one shorter text.
    _, dict_offsets, dict_data = words.dictionary.buffers()
    dict_offsets = np.frombuffer(dict_offsets, np.int64, len(words.dictionary) + 1)
    new_word_offsets = dict_offsets[
        np.append(0, np.maximum.accumulate(dict_indices) + 1)[first_word_indices]
    ]
    deduped_texts = (
        dict_data[start:end].to_pybytes().decode()
        for start, end in pairwise(new_word_offsets)
    )
    ids = np.concatenate(
        [
            encoding.encode_to_numpy(text, allowed_special="all")
            for text in deduped_texts
        ]
    )
    id_offsets = np.searchsorted(np.cumsum(token_lengths[ids]), dict_offsets, "right")

    encoded = pa.LargeListArray.from_arrays(id_offsets, ids).take(words.indices)
    return encoded.values.to_numpy(), encoded.offsets.to_numpy()[first_word_indices]


def _encode_with_tokenizer(
    texts: list[bytes], tokenizer: Tokenizer
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        np.array(
            tokenizer.encode(text.decode(), add_special_tokens=False).ids, np.uint32
        )
        for text in texts
    ]
    return np.concatenate(ids), np.cumsum([0, *map(len, ids)])


def load_encoder(spark: SparkSession, path: str) -> Encoder:
    """Load an encoder for use in Spark tasks. It adds no special tokens and never truncates or pads.

    The tokenizer is loaded on the driver and broadcast, so executors do not need access to the file.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    spec = json.loads(tokenizer.to_str())
    if _is_plain_byte_bpe(spec):
        broadcast_tables = spark.sparkContext.broadcast(_build_byte_bpe(spec))
        return lambda texts: _encode_distinct_words(texts, *broadcast_tables.value)
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    return lambda texts: _encode_with_tokenizer(texts, broadcast_tokenizer.value)

"""Encode texts as token ids with a pretrained `tokenizers` vocabulary.

Tokenization costs more than all downstream steps, so each worker tokenizes a word once and caches
the result. The ids match those from tokenizing the whole text.
"""

import json
import os
from collections.abc import Callable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from evenbooks.llm.arrays import (
    Batches,
    binary_array,
    combine_hashes,
    flatten_bytes,
    lengths_to_offsets,
    slice_batches,
)
from evenbooks.llm.rows import broadcast, limit_arrow_batch_size, text_bytes

# Token ids are serialized as binary values of little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 256 << 10
_KEY_BYTES = 24
_SLOT_BITS = 22
_CACHED_WORDS = 1_500_000
_CACHED_ID_BYTES = 32 << 20
# Latin and Cyrillic letters in UTF-8, after an optional space: a byte-level pre-tokenizer does not split these.
_PLAIN_WORD_PATTERN = r"\A ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF]|[\xC4-\xC8\xD0\xD1][\x80-\xBF])+\z"
# This byte never occurs in valid UTF-8, so no BPE merge includes it.
_SEPARATOR = 0xFF
_WORDS_PER_CALL = 16


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens` and `ids`, ending in `end_id`. Null text is treated as empty."""
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes())
    return texts.mapInArrow(
        lambda batches: encoder.value.encode_batches(batches, end_id),
        "doc_id long, n_tokens long, ids binary",
    )


def broadcast_encoder(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast an `Encoder`, which also lets each worker reuse its cache across tasks."""
    limit_arrow_batch_size(spark)
    return broadcast(spark, Encoder(Path(tokenizer_file).read_text(encoding="utf-8")))


class Encoder:
    """Caching encoder that splits texts where byte-level BPE never merges. Other tokenizers get unsplit texts."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._word_starts = _safe_word_starts(json.loads(tokenizer_json))
        self._tokenizer = None

    def encode_batches(self, batches: Batches, end_id: int) -> Batches:
        """Encode batches of `doc_id` and `text` into batches of `doc_id`, `n_tokens` and `ids`."""
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            if self._tokenizer is None:
                self._load()
            data, text_offsets = flatten_bytes(batch["text"])
            boundaries = self._cuts(data, text_offsets)
            ids, word_offsets = flatten_bytes(
                self._cache.ids_of(data, boundaries, self._ask)
            )
            offsets = (
                word_offsets[np.searchsorted(boundaries, text_offsets)]
                // TOKEN_ID_DTYPE.itemsize
            )
            ids = np.insert(ids.view(TOKEN_ID_DTYPE), offsets[1:], end_id)
            offsets += np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "ids": binary_array(ids, offsets),
                }
            )

    def _load(self) -> None:
        # Default to a single thread, since Spark allocates one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # The library's word cache duplicates ours and is not freed with its tokenizer: a reused worker
        # would leak about 30 MB per job.
        if self._word_starts is not None and hasattr(
            self._tokenizer.model, "_resize_cache"
        ):
            self._tokenizer.model._resize_cache(0)
        self._merger = Tokenizer(self._tokenizer.model)
        self._cache = _WordCache()
        # Byte-level vocabularies map printable bytes to themselves, and the rest to code points from U+0100.
        is_printable = np.array(
            [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
        )
        self._characters = np.where(
            is_printable, np.arange(256), 255 + np.cumsum(~is_printable)
        ).astype("<u2")

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Find split offsets: before a word's leading space, around its leading newline, before its comma or period."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._word_starts is not None:
            byte, next_byte = data[:-1], data[1:]
            precedes_word = (
                np.frombuffer(next_byte.tobytes().translate(self._word_starts), bool)
                & ~is_boundary[1:-1]
            )
            is_leading_newline = (byte == ord("\n")) & precedes_word
            is_letter = (byte | 0x20) - np.uint8(ord("a")) < 26
            is_boundary[:-2] |= is_leading_newline | (byte == ord(" ")) & precedes_word
            is_boundary[1:-1] |= is_leading_newline | is_letter & (
                (next_byte == ord(",")) | (next_byte == ord("."))
            )
        return np.flatnonzero(is_boundary)

    def _ask(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Plain words skip pre-tokenization, the library's slowest step."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_plain &= self._word_starts is not None
        other_words = [
            word.decode(errors="replace")
            for word in words.filter(~is_plain).to_pylist()
        ]
        encoded = [binary_array(*_encode_all(self._tokenizer, other_words))]
        if is_plain.any():
            encoded.append(self._merge(words.filter(is_plain)))
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        joined = (
            self._characters.take(np.insert(data, offsets[1:], _SEPARATOR))
            .tobytes()
            .decode("utf-16-le")
        )
        starts = (offsets + np.arange(len(offsets)))[:-1:_WORDS_PER_CALL].tolist()
        ids, _ = _encode_all(
            self._merger,
            [joined[start:stop] for start, stop in pairwise([*starts, None])],
        )
        is_separator = ids == self._tokenizer.token_to_id(chr(_SEPARATOR))
        return binary_array(
            ids[~is_separator],
            np.append(0, np.flatnonzero(is_separator) - np.arange(len(words))),
        )


class _WordCache:
    """Cache of token ids by word, backed by a hash table of about 100 MB that is cleared when full."""

    def __init__(self):
        # A key is a word's zero-padded bytes followed by its length. Words too long for a key always miss.
        lengths = np.arange(_KEY_BYTES + 1)[:, None]
        self._masks = (
            (np.arange(_KEY_BYTES) < lengths % _KEY_BYTES) * np.uint8(0xFF)
        ).view("<u8")
        self._reset(_CACHED_WORDS)

    def ids_of(
        self,
        data: np.ndarray,
        boundaries: np.ndarray,
        encode: Callable[[pa.Array], pa.Array],
    ) -> pa.Array:
        """Return the token ids of the words delimited by `boundaries`, calling `encode` on cache misses."""
        if (
            self._size + len(boundaries) > len(self._keys)
            or self._offsets[self._size] > _CACHED_ID_BYTES
        ):
            self._reset(max(len(boundaries), _CACHED_WORDS))
        lengths = np.minimum(np.diff(boundaries), _KEY_BYTES)
        sliding_windows = np.ndarray(
            len(data), f"V{_KEY_BYTES}", np.pad(data, (0, _KEY_BYTES)), strides=1
        )
        keys = sliding_windows[boundaries[:-1]].view("<u8").reshape(-1, 3)
        keys &= self._masks.take(lengths, axis=0)
        keys.view(np.uint8)[:, -1] = lengths
        hashes = combine_hashes(
            combine_hashes(keys[:, 0], keys[:, 1] + keys[:, 2]), np.uint64(0)
        )
        slots = (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)

        entries = self._slots.take(slots)
        key_diffs = self._keys.take(entries, axis=0) ^ keys
        misses = np.flatnonzero(
            (key_diffs[:, 0] | key_diffs[:, 1] | key_diffs[:, 2]) != 0
        )
        if misses.size:
            words = binary_array(data, boundaries).take(misses).dictionary_encode()
            entries[misses] = self._size + words.indices.to_numpy()
            self._append(encode(words.dictionary))
            cacheable = misses[lengths[misses] < _KEY_BYTES]
            self._keys[entries[cacheable]], self._slots[slots[cacheable]] = (
                keys[cacheable],
                entries[cacheable],
            )
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._ids)]
        return pa.Array.from_buffers(pa.large_binary(), self._size, buffers).take(
            entries
        )

    def _append(self, encoded: pa.Array) -> None:
        ids, offsets = flatten_bytes(encoded)
        offsets += self._offsets[self._size]
        if offsets[-1] > len(self._ids):
            self._ids = np.pad(self._ids, (0, offsets[-1] - len(self._ids)))
        self._ids[offsets[0] : offsets[-1]] = ids
        self._offsets[self._size : self._size + len(offsets)] = offsets
        self._size += len(encoded)

    def _reset(self, capacity: int) -> None:
        # Empty slots point to sentinel entry 0, whose key matches no word.
        self._size = 1
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._keys = np.zeros((capacity, 3), "<u8")
        self._offsets = np.zeros(capacity + 1, np.int64)
        self._ids = np.zeros(_CACHED_ID_BYTES, np.uint8)


def _encode_all(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    encoded = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return np.fromiter(
        chain.from_iterable(encoded), TOKEN_ID_DTYPE
    ), lengths_to_offsets([len(ids) for ids in encoded])


def _safe_word_starts(config: dict) -> bytes | None:
    """Return a lookup table of bytes whose preceding whitespace is a safe split point, or None if no split is safe."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens", [])
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_byte_bpe = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (config.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and "merges" in model
        and not any(model.get(option) for option in unsupported_options)
        and [token for token in model["vocab"] if chr(_SEPARATOR) in token]
        == [chr(_SEPARATOR)]
        and not any(
            token["rstrip"] or token["content"].isalpha() for token in added_tokens
        )
        and not any(
            delimiter in token["content"]
            for token in added_tokens
            for delimiter in " \n,."
        )
    )
    if not is_plain_byte_bpe:
        return None
    # Leading UTF-8 bytes of non-ASCII whitespace characters and of special tokens.
    unsafe_bytes = {
        0xC2,
        0xE1,
        0xE2,
        0xE3,
        *[token["content"].encode()[0] for token in added_tokens],
    }
    return bytes(byte > ord(" ") and byte not in unsafe_bytes for byte in range(256))

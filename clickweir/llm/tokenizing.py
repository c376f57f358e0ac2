"""Batch encoding of texts to token ids, using a tokenizer file from the ``tokenizers`` library."""

import os
from dataclasses import dataclass, field
from functools import cached_property, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from clickweir.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    splitmix64,
    iter_slices,
    split_words,
)

# Token ids are serialized as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
# With 16-bit ids a slot takes 32 bytes, so the cache holds about 1.5 million words.
CACHE_BYTES = 48 << 20
CACHED_WORD_BYTES = 16
CACHED_IDS = 7
WORDS_PER_CALL = 256
WORD_DELIMITER = "\n"


@dataclass(frozen=True)
class WordCache:
    """Direct-mapped cache of token ids for short words, ``n_bytes`` in size. A collision evicts the older word.

    Each slot stores the full word, so there are no false hits. The table is allocated lazily on the worker.
    """

    id_type: np.dtype
    n_bytes: int = CACHE_BYTES

    def find(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the cached ``words``, their concatenated token ids, and the id count per word."""
        indices, keys, slots = self._locate(words)
        entries = self._table.take(slots)
        hits = np.flatnonzero(
            reduce(np.logical_and, (entries["key"] == keys).T) & (entries["size"] > 0)
        )
        entries = entries.take(hits)
        return (
            indices[hits],
            entries["ids"][np.arange(CACHED_IDS) < entries["size"][:, None]],
            entries["size"],
        )

    def add(self, words: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Cache the ``words`` that fit in a slot, given their concatenated ``ids`` and the id count per word."""
        indices, keys, slots = self._locate(words)
        is_cacheable = (sizes[indices] > 0) & (sizes[indices] <= CACHED_IDS)
        entries = np.empty(np.count_nonzero(is_cacheable), self._table.dtype)
        entries["key"], entries["size"] = (
            keys[is_cacheable],
            sizes[indices[is_cacheable]],
        )
        entries["ids"] = ids.take(
            sizes_to_offsets(sizes)[indices[is_cacheable], None]
            + np.arange(CACHED_IDS),
            mode="clip",
        )
        self._table.put(slots[is_cacheable], entries)

    def _locate(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices, space-padded keys and slots of the ``words`` that are short enough to cache."""
        is_short = pc.binary_length(words).to_numpy() <= CACHED_WORD_BYTES
        padded = pc.ascii_rpad(words.filter(is_short), CACHED_WORD_BYTES)
        keys = np.frombuffer(padded.buffers()[2], self._table.dtype["key"], len(padded))
        hashes = reduce(lambda acc, part: splitmix64(acc + part), keys.T, 0)
        return (
            np.flatnonzero(is_short),
            keys,
            (hashes % len(self._table)).astype(np.int64),
        )

    @cached_property
    def _table(self) -> np.ndarray:
        slot_fields = [
            ("key", np.uint64, CACHED_WORD_BYTES // 8),
            ("size", self.id_type),
            ("ids", self.id_type, CACHED_IDS),
        ]
        return np.zeros(
            max(self.n_bytes // np.dtype(slot_fields).itemsize, 1), slot_fields
        )


@dataclass(frozen=True)
class TextEncoder:
    """Encodes full texts and appends ``end_id`` to each. Special tokens in the input are treated as plain text.

    Use ``by_word`` with tokenizers that drop whitespace and never merge across it. A text's ids are then the
    concatenation of its words' ids, so cached words can skip encoding, which is several times faster.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, by_word: bool = False
    ) -> "TextEncoder":
        """Load a tokenizer file. It is read once, here, so executors do not need access to it."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)

    def new_cache(self, n_bytes: int = CACHE_BYTES) -> WordCache:
        """Create an empty cache with the smallest id type that fits this vocabulary."""
        return WordCache(
            np.min_scalar_type(
                max(Tokenizer.from_str(self.definition).get_vocab().values())
            ),
            n_bytes,
        )

    def encode(self, texts: pa.Array, cache: WordCache) -> list[bytes]:
        """Return the token ids of each text, treating null as empty. ``cache`` retains words across calls."""
        encoded_texts = (
            self._encode_by_word(texts, cache)
            if self.by_word
            else map(bytes, map(self._ids, texts.to_pylist()))
        )
        end_token = np.array([self.end_id], ID_TYPE).tobytes()
        return [encoded + end_token for encoded in encoded_texts]

    def _encode_by_word(self, texts: pa.Array, cache: WordCache) -> list[bytes]:
        words, offsets = split_words(texts)
        hit_indices, hit_ids, hit_sizes = cache.find(words.dictionary)
        miss_indices = np.delete(np.arange(len(words.dictionary)), hit_indices)
        miss_words = words.dictionary.take(miss_indices)
        miss_ids, miss_sizes = self._word_ids(miss_words.to_numpy(zero_copy_only=False))
        cache.add(miss_words, miss_ids, miss_sizes)

        encoded = _to_binary_array(
            np.append(hit_ids, miss_ids), np.append(hit_sizes, miss_sizes)
        )
        positions = np.empty(len(encoded), np.int64)
        positions[np.append(hit_indices, miss_indices)] = np.arange(len(encoded))
        return pc.binary_join(
            to_list_array(
                encoded.take(positions.take(words.indices.to_numpy())), offsets
            ),
            b"",
        ).to_pylist()

    def _word_ids(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the id count per word.

        The overhead of a tokenizer call is as high as the cost of encoding a word, so words are batched, each
        terminated by a custom delimiter token.
        """
        batches = (
            self._ids(WORD_DELIMITER.join(words[batch]) + WORD_DELIMITER)
            for batch in iter_slices(len(words), WORDS_PER_CALL)
        )
        ids = np.concatenate([np.empty(0, ID_TYPE), *batches])
        delimiter_indices = np.flatnonzero(
            ids == self._tokenizer.token_to_id(WORD_DELIMITER)
        )
        return (
            np.delete(ids, delimiter_indices),
            np.diff(delimiter_indices, prepend=-1) - 1,
        )

    def _ids(self, text: str | None) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text or ""], add_special_tokens=False)[
                0
            ].ids,
            ID_TYPE,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self.by_word:
            tokenizer.add_tokens([AddedToken(WORD_DELIMITER, normalized=False)])
        return tokenizer


def _to_binary_array(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split ``ids`` into consecutive runs of the given ``sizes`` and return them as a binary array."""
    buffers = (ID_TYPE.itemsize * sizes_to_offsets(sizes)).astype(np.int32), ids.astype(
        ID_TYPE, copy=False
    )
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, *map(pa.py_buffer, buffers)]
    )

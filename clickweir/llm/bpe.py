"""Byte-level BPE built on Spark SQL higher-order functions. No Python runs on the executors.

Spark map lookups are linear scans. Each lookup table is therefore a hash table: an array of small maps (buckets)
indexed by a hash of the key, which keeps the lookup cost independent of the vocabulary size.
"""

import base64
import json
import re
import sys
import unicodedata
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property, partial
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.session import materialize, spread

# Pre-tokenization regex for the public GPT-2 family of vocabularies. Letters, the common case, are matched first.
WORD_PATTERN = (
    r" ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
LEXICON_WORDS = 1 << 18
LEXICON_WORD_BYTES = 32
WORDS_PER_SLOT = 2
PAIR_HASH_MULTIPLIER = 1021
# A pair is packed into one integer (rank in the high bits, left id in the low bits), so the minimum merges next.
ID_BITS = 31
MAX_ID = (1 << ID_BITS) - 1
NO_MERGE_RANK = MAX_ID << ID_BITS


@dataclass(frozen=True)
class BytePairCodec:
    """BPE encoder and decoder for a trained vocabulary. ``ranks`` maps each token to its rank, which is also its id."""

    ranks: dict[bytes, int]
    pattern: str = WORD_PATTERN

    @classmethod
    def from_file(
        cls, path: str | Path, pattern: str = WORD_PATTERN
    ) -> "BytePairCodec":
        """Read a rank file in the tiktoken format: one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(
        self,
        docs: DataFrame,
        text_col: str = "text",
        ids_col: str = "token_ids",
        lexicon_words: int = LEXICON_WORDS,
    ) -> DataFrame:
        """Tokenize each full text in ``docs`` and store the token ids in ``ids_col``, replacing any existing column.

        Up to ``lexicon_words`` of the most frequent words in the corpus are encoded once and sent to every task
        as a lookup table. All other words are encoded inline. The lexicon is only a cache and never changes the
        result, and the texts are not shuffled.

        Null or empty texts yield an empty array. There are no special tokens. All rows are kept, including duplicates.
        """
        words = F.regexp_extract_all(
            F.coalesce(text_col, F.lit("")), F.lit(_to_java_pattern(self.pattern)), 0
        )
        lexicon_df = self._lexicon(
            docs.select(F.explode(words).alias("word")), lexicon_words
        )

        def encode_text(rank_map: Column, lexicon: Column) -> Column:
            def encode_word(word: Column) -> Column:
                bucket = F.get(lexicon, F.pmod(F.hash(word), F.size(lexicon)))
                return F.coalesce(bucket[word], self._merge(word, rank_map))

            return F.flatten(F.transform(words, encode_word))

        return _with_scalar_subqueries(
            docs, ids_col, encode_text, self._rank_map(docs.sparkSession), lexicon_df
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to their concatenated bytes. Null and out-of-vocabulary ids are skipped."""
        tokens_by_id = [None] * self._size
        for token, rank in self.ranks.items():
            tokens_by_id[rank] = base64.b64encode(token).decode()
        vocab = _array_literal(tokens_by_id, "array<binary>")
        tokens = F.transform(ids, lambda token_id: F.get(vocab, token_id))
        # Casting between binary and string preserves the bytes, and strings can be joined in one linear pass.
        return F.array_join(tokens.cast("array<string>"), "").cast("binary")

    def _merge(self, word: Column, rank_map: Column) -> Column:
        """Encode one word by folding over its bytes, merging all lowest-ranked pairs in each iteration.

        The accumulator holds packed pairs, the last of which is always unranked. Once no pair can be merged,
        it holds plain ids and the remaining iterations are no-ops.
        """
        byte_ids = _array_literal(
            [self.ranks[bytes([value])] for value in range(256)], "array<bigint>"
        )
        word_bytes = F.split(F.decode(word.cast("binary"), "ISO-8859-1"), "")
        init_ids = F.transform(word_bytes, lambda byte: F.get(byte_ids, F.ascii(byte)))

        def merge_step(acc: Column, _: Column) -> Column:
            def next_state(min_pair: Column) -> Column:
                merged = self._merge_lowest(acc, min_pair, rank_map)
                return F.when(min_pair < NO_MERGE_RANK, merged).otherwise(
                    F.transform(acc, _left_id)
                )

            return F.when(F.element_at(acc, -1) < NO_MERGE_RANK, acc).otherwise(
                _let(F.array_min(acc), next_state)
            )

        return _let(
            init_ids,
            lambda ids: F.aggregate(ids, self._pairs(ids, rank_map), merge_step),
        ).cast("array<int>")

    def _merge_lowest(
        self, pairs: Column, min_pair: Column, rank_map: Column
    ) -> Column:
        """Merge ``min_pair`` in ``pairs``. It usually occurs once, in which case only two ranks are recomputed."""
        merged_id = _pair_rank(min_pair)

        def splice(pos: Column, tail: Column) -> Column:
            left_pair = self._pair(_left_id(F.get(pairs, pos - 2)), merged_id, rank_map)
            right_pair = self._pair(merged_id, _left_id(F.get(tail, 0)), rank_map)
            rebuilt_pairs = _let(
                _merge_pair(pairs, min_pair), lambda ids: self._pairs(ids, rank_map)
            )
            return (
                F.when(F.array_contains(tail, min_pair), rebuilt_pairs)
                .when(pos == 1, F.concat(F.array(right_pair), tail))
                .otherwise(
                    F.concat(
                        F.slice(pairs, 1, pos - 2), F.array(left_pair, right_pair), tail
                    )
                )
            )

        first_pos = F.array_position(pairs, min_pair).cast("int")
        return _let(
            first_pos,
            lambda pos: _let(
                F.slice(pairs, pos + 2, F.size(pairs)), lambda tail: splice(pos, tail)
            ),
        )

    def _pairs(self, ids: Column, rank_map: Column) -> Column:
        """Pack each id and its successor into a pair. The last id has no successor, so its pair is unranked."""
        return F.transform(
            ids, lambda left, i: self._pair(left, F.get(ids, i + 1), rank_map)
        )

    def _pair(self, left: Column, right: Column, rank_map: Column) -> Column:
        bucket = F.get(
            rank_map,
            (left * PAIR_HASH_MULTIPLIER + right)
            .bitwiseAND(self._size - 1)
            .cast("int"),
        )
        return F.coalesce(bucket[right], F.lit(NO_MERGE_RANK)) + left

    def _lexicon(self, words: DataFrame, max_words: int) -> DataFrame:
        """Build a single-row hash table from the most frequent short words to their ids (about 100 bytes per word)."""
        counts = (
            words.filter(F.octet_length("word") <= LEXICON_WORD_BYTES)
            .groupBy("word")
            .count()
        )
        repeated_words = materialize(counts.filter(F.col("count") > 1))
        # Select whole frequency bins to avoid sorting the words in a single task.
        freq_bin = F.floor(8 * F.log2("count"))
        num_words, min_bin = 0, None
        for bin_id, bin_size in sorted(
            repeated_words.groupBy(freq_bin).count().collect(), reverse=True
        ):
            if num_words + bin_size > max_words:
                break
            num_words, min_bin = num_words + bin_size, bin_id
        top_words = spread(repeated_words.filter(freq_bin >= F.lit(min_bin)), "word")
        merge = partial(self._merge, F.col("word"))
        entries = materialize(
            _with_scalar_subqueries(
                top_words, "ids", merge, self._rank_map(words.sparkSession)
            )
        )

        num_buckets = num_words // WORDS_PER_SLOT + 1
        by_bucket = entries.groupBy(
            F.pmod(F.hash("word"), F.lit(num_buckets)).alias("id")
        )
        non_empty_buckets = by_bucket.agg(
            F.collect_list(F.struct("word", "ids")).alias("entries")
        )
        all_buckets = words.sparkSession.range(num_buckets).join(
            non_empty_buckets, "id", "left"
        )
        sorted_buckets = F.sort_array(F.collect_list(F.struct("id", "entries")))
        hash_table = F.transform(
            sorted_buckets, lambda bucket: F.map_from_entries(bucket["entries"])
        )
        return materialize(all_buckets.select(hash_table.alias("lexicon")))

    @cached_property
    def _size(self) -> int:
        """The smallest power of two greater than every token id."""
        return 1 << max(self.ranks.values()).bit_length()

    def _rank_map(self, spark: SparkSession) -> DataFrame:
        """Return the rank map as a single-row DataFrame. As a literal expression, it would bloat every printed plan."""
        return spark.createDataFrame(pa.table({"rank_map": self._rank_slots}))

    @cached_property
    def _rank_slots(self) -> pa.Array:
        """Hash table of merge ranks. The multiplier is odd, so the bucket and right id determine the left id."""
        buckets = [[] for _ in range(self._size)]
        for token, rank in self.ranks.items():
            if len(token) > 1:
                left, right = self._halves(token)
                buckets[(left * PAIR_HASH_MULTIPLIER + right) % self._size].append(
                    (right, rank << ID_BITS)
                )
        return pa.array(
            [[bucket or None for bucket in buckets]],
            pa.list_(pa.map_(pa.int64(), pa.int64())),
        )

    def _halves(self, token: bytes) -> tuple[int, int]:
        """Return the unique id pair that merges into ``token``, found by applying lower-ranked merges to its bytes."""
        parts = [bytes([value]) for value in token]
        token_rank = self.ranks[token]
        while len(parts) > 2:
            rank, pos = min(
                (self.ranks.get(a + b, token_rank), i)
                for i, (a, b) in enumerate(pairwise(parts))
            )
            if rank >= token_rank:
                raise ValueError(
                    f"the token {token!r} does not come from merging tokens of lower rank"
                )
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]


@cache
def _to_java_pattern(pattern: str) -> str:
    """Adapt ``pattern`` to match Unicode whitespace, and letters and numbers newer than the JVM's Unicode version."""
    classes = "".join(
        unicodedata.category(chr(code_point))[0]
        for code_point in range(sys.maxunicode + 1)
    )
    for name in "LN":
        ranges = "".join(
            rf"\x{{{run.start():x}}}-\x{{{run.end() - 1:x}}}"
            for run in re.finditer(f"{name}+", classes)
        )
        pattern = pattern.replace(
            rf"\p{{{name}}}", rf"[\p{{{name}}}[\p{{Cn}}&&[{ranges}]]]"
        )
    return f"(?U){pattern}"


def _merge_pair(pairs: Column, min_pair: Column) -> Column:
    """Return the ids after merging every occurrence of ``min_pair``. Overlaps are resolved left to right."""
    match_mask = F.array_join(
        F.transform(pairs, lambda pair: F.when(pair == min_pair, "x").otherwise("-")),
        "",
    )
    tags = F.split(F.regexp_replace(match_mask, "x.", "LR"), "")

    def to_token_id(pair: Column, tag: Column) -> Column:
        return F.when(tag == "L", _pair_rank(pair)).when(tag == "-", _left_id(pair))

    return F.filter(
        F.zip_with(pairs, tags, to_token_id), lambda token_id: token_id.isNotNull()
    )


def _pair_rank(pair: Column) -> Column:
    return F.shiftright(pair, ID_BITS)


def _left_id(pair: Column) -> Column:
    return pair.bitwiseAND(MAX_ID)


def _array_literal(values: list, data_type: str) -> Column:
    """Build an array literal from JSON. The optimizer parses it once through constant folding."""
    return F.from_json(F.lit(json.dumps(values, separators=(",", ":"))), data_type)


def _with_scalar_subqueries(
    df: DataFrame, name: str, func: Callable[..., Column], *tables: DataFrame
) -> DataFrame:
    """Add the column ``name`` to ``df`` by applying ``func`` to the scalar values of the single-row ``tables``.

    Subqueries are not allowed inside higher-order functions. Each is added as a column that is referenced once,
    so the optimizer inlines it and each task receives it as one constant that is never copied into a row.
    """
    subquery_cols = {f"_{uuid.uuid4().hex}": table.scalar() for table in tables}

    def bind(unbound: list[str], *bound: Column) -> Column:
        if not unbound:
            return func(*bound)
        return _let(
            F.col(unbound[0]), lambda constant: bind(unbound[1:], *bound, constant)
        )

    return (
        df.withColumns(subquery_cols)
        .withColumn(name, bind(list(subquery_cols)))
        .drop(*subquery_cols)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. ``body`` is the finish function of an empty ``aggregate``."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)

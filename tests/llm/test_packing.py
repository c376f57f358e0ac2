"""Tests for sequence packing: best-fit placement, tokenization and document reconstruction."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clickweir.llm.packing import (
    PackingConfig,
    Piece,
    pack_best_fit,
    pack_documents,
    build_sequences,
)
from clickweir.llm.queries import packed_pieces
from clickweir.llm.tokenizing import ID_TYPE, TextEncoder
from tests.llm.made_up import DOCS_SCHEMA, prose, get_tokenizer_path
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder.from_file(
        get_tokenizer_path("word_bpe_49k.json"), end_id=1, by_word=True
    )


def reference_token_ids(encoder: TextEncoder, texts: list) -> list[bytes]:
    tokenizer = Tokenizer.from_str(encoder.definition)
    tokenizer.encode_special_tokens = True
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [np.array([*encoding.ids, 1], ID_TYPE).tobytes() for encoding in encodings]


def pack_lengths(lengths: list[int], packing: PackingConfig) -> list[tuple]:
    pieces = (
        Piece(n, 0, length, memoryview(bytes(4 * length)))
        for n, length in enumerate(lengths)
    )
    return [
        ([piece.length for piece in window.pieces], closed)
        for window, closed in pack_best_fit(pieces, packing)
    ]


def test_selects_best_fit_window_and_closes_fullest():
    unlimited_padding = PackingConfig(capacity=10, open_windows=2, max_padding=10)
    assert pack_lengths([5, 7, 2, 6, 4], unlimited_padding) == [
        ([7, 2], True),
        ([6, 4], True),
        ([5], False),
    ]
    assert pack_lengths([4, 23], unlimited_padding) == [
        ([10], True),
        ([10], True),
        ([4, 3], False),
    ]


def test_splits_piece_to_avoid_exceeding_max_padding():
    assert pack_lengths([6, 7, 8], PackingConfig(10, 2, max_padding=1)) == [
        ([7, 3], True),
        ([6], False),
        ([5], False),
    ]


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer(name, by_word):
    rng = random.Random(1)
    alphabet = [
        *" \t\n\x0b\x1c\x85\xa0\u3000aBΣςİß1.'漢😀\u0301\u030c",
        "'s",
        "<|endoftext|>",
    ]
    texts = [None, "", " "] + [
        "".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(500)
    ]
    encoder = TextEncoder.from_file(get_tokenizer_path(name), end_id=1, by_word=by_word)
    cache = encoder.new_cache()
    for batch in (texts[:300], texts):
        assert encoder.encode(pa.array(batch), cache) == reference_token_ids(
            encoder, batch
        )


@pytest.mark.parametrize("cache_bytes", [0, 256, 1 << 20])
def test_token_ids_are_independent_of_word_cache_size(encoder, cache_bytes):
    boundary_words = [
        "a" * 15,
        "a" * 16,
        "a" * 17,
        "é" * 8,
        "é" * 9,
        "1234567",
        "12345678",
        "a",
        "a\0",
        "\0",
        "\xa0",
    ]
    texts = [" ".join(boundary_words), prose(random.Random(3), 500)]
    cache = encoder.new_cache(cache_bytes)
    for batch in ([None], ["\xa0"], ["a" * 17], texts, texts):
        assert encoder.encode(
            pa.array(batch, pa.string()), cache
        ) == reference_token_ids(encoder, batch)


def test_word_cache_stores_only_short_words(encoder):
    cache = encoder.new_cache()
    encoder.encode(pa.array([f"river 12345678 {'a' * 17} café"]), cache)
    hit_indices, _, token_counts = cache.find(
        pa.array(["ferry", "river", "12345678", "a" * 17, "café"])
    )
    assert (hit_indices.tolist(), token_counts.tolist()) == ([1, 4], [1, 1])


def test_documents_can_be_reconstructed_from_sequences(table, encoder):
    rng = random.Random(2)
    texts = [prose(rng, rng.randrange(40)) for _ in range(400)] + [
        None,
        "",
        prose(rng, 30_000),
    ]
    rows = [*enumerate(texts), (None, "no id")]
    packing = PackingConfig(capacity=128, open_windows=4, max_padding=3, fan_in=2)
    pieces_df = pack_documents(
        table(DOCS_SCHEMA, rows).repartition(5), encoder, packing
    )
    sequences = {
        row[0]: row[1:]
        for row in collect_tuples(build_sequences(pieces_df, capacity=128, pad_id=7))
    }
    reconstructed = defaultdict(bytes)
    for piece in pieces_df.orderBy("start").collect():
        assert len(reconstructed[piece.doc_id]) == 4 * piece.start
        reconstructed[piece.doc_id] += sequences[piece.sequence_id][0][
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]
    assert [reconstructed[doc_id] for doc_id, _ in rows] == reference_token_ids(
        encoder, [text for _, text in rows]
    )
    assert all(
        token_ids[4 * sum(lengths) :] == b"\7\0\0\0" * (128 - sum(lengths))
        for token_ids, lengths in sequences.values()
    )
    assert (
        sum(sum(lengths) < 125 for _, lengths in sequences.values())
        <= packing.open_windows
    )


def test_preserves_duplicate_rows_and_handles_empty_input(table, encoder):
    pieces_df = pack_documents(table(DOCS_SCHEMA, [(5, "a b")] * 2), encoder)
    assert collect_tuples(pieces_df.select("doc_id", "length", "offset")) == [
        (5, 3, 0),
        (5, 3, 3),
    ]
    assert pack_documents(table(DOCS_SCHEMA, []), encoder).isEmpty()


def test_packs_entire_corpus_with_little_padding(spark, shop_dir, encoder):
    docs = dict(
        collect_tuples(
            spark.read.parquet(f"{shop_dir}/documents.parquet").select("doc_id", "text")
        )
    )
    token_ids = dict(
        zip(docs, reference_token_ids(encoder, list(docs.values())), strict=True)
    )
    pieces = packed_pieces(spark, shop_dir).toPandas()
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][4 * piece.start : 4 * (piece.start + piece.length)]
        )
    assert pieces.groupby("doc_id")["length"].sum().to_dict() == {
        doc_id: len(token_ids[doc_id]) // 4 for doc_id in docs
    }
    sequence_lengths = pieces.groupby("sequence_id")["length"].sum()
    assert sequence_lengths.max() <= 2048 and sequence_lengths.mean() >= 0.99 * 2048

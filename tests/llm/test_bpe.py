"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import random
from hashlib import sha256

import pytest
import tiktoken

from clickweir.llm.bpe import BytePairCodec
from clickweir.llm.queries import token_round_trip
from tests.llm.made_up import DOCS_SCHEMA, prose, get_tokenizer_path
from tests.support import assert_same_rows, get_final_plan, create_df, collect_tuples

# The pre-tokenization regex published with the vocabularies.
REFERENCE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SINGLE_BYTE_RANKS = {bytes([value]): value for value in range(256)}
TINY_CODEC = BytePairCodec(
    SINGLE_BYTE_RANKS
    | {b"aa": 256, b"ab": 257, b"aaaa": 258, b"aaa": 259, b"abab": 260, b" ab": 261}
)


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec.from_file(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def build_reference_encoding(codec: BytePairCodec) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "expected",
        pat_str=REFERENCE_PATTERN,
        mergeable_ranks=codec.ranks,
        special_tokens={},
    )


def assert_round_trip(codec: BytePairCodec, encoded_df) -> None:
    reference = build_reference_encoding(codec)
    for text, token_ids, decoded in collect_tuples(
        encoded_df.select(
            "text", "token_ids", codec.decode("token_ids").alias("decoded")
        )
    ):
        assert token_ids == reference.encode_ordinary(text or "")
        assert decoded == (text or "").encode()


def test_edge_case_texts_round_trip(table, codec):
    rng = random.Random(1)
    alphabet = " \t\n\r\x00\x1c\x85\xa0\u2003\u3000\ufeff's'llaeé\u0301ßİ1½٣漢字ひ한😀\U000323af\U0001e4d0!.,-"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(300)]
    texts += [
        None,
        "",
        "same",
        "same",
        "<|endoftext|>",
        "it's  I'M   x \n\n y  ",
        prose(rng, 20_000, "cc"),
    ]
    texts += [
        "a" * 50_001,
        "=" * 777,
        " " * 999,
        "".join(rng.choices("abcdefgh", k=1500)),
    ]
    encoded_df = codec.encode(
        table(DOCS_SCHEMA, [(None, text) for text in texts]), lexicon_words=500
    )
    assert encoded_df.count() == len(texts)
    assert_round_trip(codec, encoded_df)


@pytest.mark.parametrize("lexicon_words", [0, 1000])
def test_overlapping_pairs_merge_left_to_right_with_or_without_lexicon(
    table, lexicon_words
):
    rng = random.Random(2)
    rows = [(n, "".join(rng.choices("aaab ", k=40))) for n in range(300)]
    assert_round_trip(
        TINY_CODEC,
        TINY_CODEC.encode(table(DOCS_SCHEMA, rows), lexicon_words=lexicon_words),
    )


def test_encode_plan_has_no_python_udf_shuffle_or_lexicon_copy(spark, tmp_path):
    create_df(spark, DOCS_SCHEMA, [(1, "ab ab ab")]).write.parquet(
        str(tmp_path / "docs")
    )
    plan = get_final_plan(TINY_CODEC.encode(spark.read.parquet(str(tmp_path / "docs"))))
    assert (
        "Python" not in plan and "Exchange" not in plan and plan.count("Project") == 1
    )


def test_empty_input_returns_empty_result(table):
    assert TINY_CODEC.encode(table(DOCS_SCHEMA, [])).isEmpty()


def test_decode_preserves_invalid_utf8_and_skips_unknown_ids(table):
    ids_df = table("ids array<int>", [([0xC3, 257, None, 9999, -1],), ([],), (None,)])
    assert collect_tuples(ids_df.select(TINY_CODEC.decode("ids"))) == [
        (b"\xc3ab",),
        (b"",),
        (None,),
    ]


def test_rejects_invalid_merge_ranks(table):
    with pytest.raises(ValueError, match="abc"):
        BytePairCodec(SINGLE_BYTE_RANKS | {b"abc": 256, b"ab": 257}).encode(
            table(DOCS_SCHEMA, [])
        )


def test_corpus_digests_match_tiktoken(spark, shop_dir, codec):
    encode = build_reference_encoding(codec).encode_ordinary
    expected = []
    for doc_id, text in collect_tuples(
        spark.read.parquet(f"{shop_dir}/documents.parquet").select("doc_id", "text")
    ):
        token_ids = encode(text)
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(
                    sha256(x.encode()).hexdigest()
                    for x in (",".join(map(str, token_ids)), text)
                ),
            )
        )
    assert_same_rows(token_round_trip(spark, shop_dir), expected)


def test_null_and_empty_texts_hash_as_empty_string(spark, tmp_path, codec):
    create_df(spark, DOCS_SCHEMA, [(1, None), (2, "")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    empty_digest = sha256().hexdigest()
    assert_same_rows(
        token_round_trip(spark, str(tmp_path)),
        [(1, 0, empty_digest, empty_digest), (2, 0, empty_digest, empty_digest)],
    )

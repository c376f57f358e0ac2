"""Entry points that run each corpus operator with production settings, given a session and a data directory.

The directory contains the ``documents``, ``labels``, ``pages`` and ``embeddings`` Parquet tables. Tokenizer files
are loaded from the directory in the ``TOKENIZER_DIR`` environment variable, unless another is given.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.llm.bpe import BytePairCodec
from clickweir.llm.embedding_dedup import near_duplicate_vectors
from clickweir.llm.extraction import TextExtractor
from clickweir.llm.language import LanguageModel
from clickweir.llm.minhash import MinHash, near_duplicates
from clickweir.llm.packing import pack_documents
from clickweir.llm.pivot_search import PivotIndex, fixed_point
from clickweir.llm.quality import QualityModel
from clickweir.llm.sharding import write_shards
from clickweir.llm.tokenizing import TextEncoder
from clickweir.llm.urls import ALLOW, BLOCK, Rule, UrlModel, is_known_bad
from clickweir.session import create_scratch_dir

MIN_QUALITY = 0.3
END_OF_DOCUMENT_ID = 1
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_training_encoder(tokenizer_dir: str | None = None) -> TextEncoder:
    """Load the tokenizer used to build training sequences."""
    return TextEncoder.from_file(
        _resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        END_OF_DOCUMENT_ID,
        by_word=True,
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to shards of at most 64 MiB of text, then read them back to report each document's shard."""
    docs = read_table(spark, data_dir, "documents")
    path = f"{create_scratch_dir(spark)}/shards"
    shards = write_shards(docs, path)
    written_docs = spark.read.schema(
        docs.select("doc_id", "text").schema.add("shard_id", "long")
    ).parquet(path)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    assignments = written_docs.select("doc_id", n_bytes, "shard_id")
    return assignments.join(shards, "shard_id").select(
        "doc_id", "n_bytes", *shards.columns
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95 and mark one to keep per cluster."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, with a third of them ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(3) == 1
    prediction = LanguageModel.fit(docs.filter(~held_out)).identify("text")
    with_predictions = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    )
    return with_predictions.select("doc_id", "held_out", "verdict.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th embedding, quantizing to steps of 1/1024."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", fixed_point(F.col("embedding"), 1024)
    )
    return PivotIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", "url", TextExtractor.fit(pages).main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, with SHA-256 digests of the token ids and the decoded text."""
    codec = BytePairCodec.from_file(
        _resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return codec.encode(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(_to_comma_separated("token_ids"), 256).alias("ids_sha256"),
        F.sha2(codec.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, with a fifth of the labels ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(5) == 0
    model = QualityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        model.assess("text")["score"].alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with Jaccard similarity of at least 0.85 on 5-word shingles and mark one to keep per cluster."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(threshold=0.85)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    return build_piece_report(
        pack_documents(
            read_table(spark, data_dir, "documents"),
            load_training_encoder(tokenizer_dir),
        )
    ).drop("ids")


def build_piece_report(pieces: DataFrame) -> DataFrame:
    """Add a CRC32 checksum to packed pieces so that consumers can verify their token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model trained on known-bad URLs."""
    pages = read_table(spark, data_dir, "pages")
    labelled = pages.select(
        "url", is_known_bad(F.col("url"), URL_RULES).alias("blocked")
    )
    return UrlModel.fit(labelled).judge(pages, URL_RULES)


def _to_comma_separated(array_col: str) -> Column:
    """Format an integer array as comma-separated text. Unlike a cast, ``to_json`` allocates no per-element string."""
    return F.substring_index(F.substring_index(F.to_json(array_col), "[", -1), "]", 1)


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename

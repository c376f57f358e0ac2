"""Build training sequences from raw documents: quality filter, language filter, deduplication, packing.

Each stage takes a Spark session, the previous stage's output, and the data directory. Its result is
materialized in the shared checkpoint directory, so losing an executor never recomputes an earlier stage.
The three filters preserve all input columns, regardless of their names, and every stage returns an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from clickweir.llm.language import LanguageModel
from clickweir.llm.minhash import MinHash, near_duplicates
from clickweir.llm.packing import pack_documents
from clickweir.llm.quality import QualityModel
from clickweir.llm.queries import (
    MIN_QUALITY,
    build_piece_report,
    read_table,
    load_training_encoder,
)
from clickweir.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-scoring documents using a classifier trained on the labelled documents in ``sf_dir``.

    Null text is scored as empty, and duplicate rows get the same result. Without labels, all rows are kept.
    """
    model = QualityModel.fit(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return docs.filter(model.assess("text")["score"] >= MIN_QUALITY)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or match none of the languages in the ``lang`` column of ``docs``.

    Prediction ignores a document's own ``lang``, null or not, and duplicate rows get the same result.
    """
    return docs.filter(~LanguageModel.fit(docs).identify("text")["rejected"])


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts, keeping the smallest id in each cluster linked by 80% five-word shingle similarity.

    Texts without words never match other texts. Duplicate rows are kept once, and rows with a null id are dropped.
    """
    kept_ids_df = (
        near_duplicates(docs, MinHash(threshold=0.8)).filter("kept").select("doc_id")
    )
    # Force a sort-merge join: the ids grow with the corpus, but compress so well that Spark would broadcast millions.
    return docs.dropDuplicates(["doc_id"]).join(
        kept_ids_df.hint("merge"), docs["doc_id"] == kept_ids_df["doc_id"], "left_semi"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return the pieces with their ids. Null text is treated as empty."""
    return build_piece_report(pack_documents(docs, load_training_encoder()))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_copy),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

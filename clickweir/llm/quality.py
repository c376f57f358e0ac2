"""Document quality scoring with attention-based multiple-instance learning.

Labels are only available per document, but low-quality content may be limited to part of one. Each document is
therefore modelled as a bag of passages: all are encoded, and the model learns from the labels which to attend to.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    hash_strings,
    splitmix64,
    offsets_to_segment_ids,
    split_words,
    iter_text_slices,
    limit_arrow_batch_size,
)
from clickweir.llm.attention import Weights, forward, init_weights, train
from clickweir.llm.sampling import bounded_sample

PASSAGE_WORDS = 64
WORD_BUCKETS = 64
SHAPE_BUCKETS = 96
LENGTH_CLASSES = 14
SYMBOL_CLASSES = 5


@dataclass(frozen=True)
class QualityModel:
    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "quality",
        sample_docs: int = 4000,
        sample_bytes: int = 32 << 20,
        steps: int = 600,
    ) -> "QualityModel":
        """Train on the documents that ``labels`` marks 1 (good) or 0 (bad), using only their text as input.

        Training uses at most ``sample_docs`` whole documents totalling at most ``sample_bytes``. Labels are
        sampled first and broadcast to avoid shuffling the corpus. Null ids, other label values and other columns
        are ignored, null texts are treated as empty, and duplicate rows count once. Without labels, every text
        scores 0.5.
        """
        limit_arrow_batch_size(docs.sparkSession)
        doc_labels = labels.select(
            F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
        )
        sampled_labels = bounded_sample(
            doc_labels.filter(F.col("label").isin(0, 1)).dropna(), "id", sample_docs
        )
        examples = docs.select(
            F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")
        )
        examples = examples.join(F.broadcast(sampled_labels), "id")
        sample = bounded_sample(
            examples, "id", sample_docs, (F.octet_length("text"), sample_bytes)
        ).toArrow()
        if not len(sample):
            return cls(
                init_weights(extract_passage_features(pa.array([""]))[0].shape[1])
            )
        sample = sample.sort_by([("text", "ascending"), ("label", "ascending")])
        texts = sample["text"].combine_chunks()
        feature_batches = (
            extract_passage_features(texts[row_slice])
            for row_slice in iter_text_slices(texts)
        )
        bags = [
            bag
            for features, offsets in feature_batches
            for bag in np.split(features, offsets[1:-1])
        ]
        return cls(train(bags, sample["label"].to_numpy(), steps))

    def assess(self, text: Column | str) -> Column:
        """Score each full text, returning a struct of ``score`` (0 to 1) and per-passage ``attention`` weights.

        A null or blank text is scored as a single empty passage.
        """

        def score_slice(texts: pa.Array) -> pa.Array:
            features, offsets = extract_passage_features(texts)
            result = forward(self.weights, features, offsets)
            columns = {
                "score": result.probability,
                "attention": to_list_array(result.attention, offsets),
            }
            return pa.record_batch(columns).to_struct_array()

        @F.arrow_udf("struct<score: double, attention: array<double>>")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [score_slice(texts[row_slice]) for row_slice in iter_text_slices(texts)]
            )

        return quality(text)


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, along with per-text row offsets.

    Each text is split evenly into the fewest passages of at most ``PASSAGE_WORDS`` words. The features are the
    square roots of the normalized histograms of each categorical word feature, and of the passage's fill ratio.
    """
    words, word_offsets = split_words(texts)
    word_counts = np.diff(word_offsets)
    text_ids = offsets_to_segment_ids(word_offsets)
    offsets = sizes_to_offsets(np.maximum(-(-word_counts // PASSAGE_WORDS), 1))
    positions = np.arange(len(words)) - word_offsets[text_ids]
    passage_ids = (
        offsets[text_ids]
        + positions * np.diff(offsets)[text_ids] // word_counts[text_ids]
    )

    word_ids = words.indices.to_numpy()
    prev_word_ids = np.where(positions > 0, np.roll(word_ids, 1), -1)
    word_features = [
        (classes[word_ids], n_classes)
        for classes, n_classes in _categorize_words(words.dictionary)
    ]
    word_features.append((word_ids == prev_word_ids, 2))
    word_features.append(
        (_is_repeat(passage_ids * len(words.dictionary) + word_ids), 2)
    )
    word_features.append(
        (
            _is_repeat(
                splitmix64(text_ids * len(words.dictionary) + word_ids)
                + prev_word_ids.astype(np.uint64)
            ),
            2,
        )
    )

    histograms = [
        np.bincount(
            passage_ids * n_classes + classes, minlength=offsets[-1] * n_classes
        ).reshape(-1, n_classes)
        for classes, n_classes in word_features
    ]
    passage_lengths = np.bincount(passage_ids, minlength=offsets[-1])[:, None]
    ratios = np.hstack(
        [
            np.hstack(histograms) / np.maximum(passage_lengths, 1),
            passage_lengths / PASSAGE_WORDS,
        ]
    )
    return np.sqrt(ratios, dtype=np.float32), offsets


def _categorize_words(words: pa.Array) -> list[tuple[np.ndarray, int]]:
    """Return a (class per word, number of classes) pair for spelling, shape, length, symbol count and case."""

    def bucket_by_hash(strings: pa.Array, n_buckets: int) -> tuple[np.ndarray, int]:
        return (hash_strings(strings.dictionary_encode()) % n_buckets).astype(
            np.int64
        ), n_buckets

    def bucket_by_length(strings: pa.Array, n_classes: int) -> tuple[np.ndarray, int]:
        return np.minimum(pc.utf8_length(strings).to_numpy(), n_classes - 1), n_classes

    letter_shapes = pc.replace_substring_regex(
        words, r"[\pL\pM]+", "a"
    ).dictionary_encode()
    word_shapes = pc.replace_substring_regex(letter_shapes.dictionary, r"\pN+", "0")
    symbols = pc.replace_substring_regex(word_shapes, "[a0]", "")
    case_checks = (pc.utf8_is_lower, pc.utf8_is_title, pc.utf8_is_upper)
    case_classes = np.select(
        [check(words).to_numpy(zero_copy_only=False) for check in case_checks],
        range(len(case_checks)),
        len(case_checks),
    )
    return [
        bucket_by_hash(pc.utf8_lower(words), WORD_BUCKETS),
        bucket_by_hash(word_shapes.take(letter_shapes.indices), SHAPE_BUCKETS),
        bucket_by_length(words, LENGTH_CLASSES),
        bucket_by_length(symbols.take(letter_shapes.indices), SYMBOL_CLASSES),
        (case_classes, len(case_checks) + 1),
    ]


def _is_repeat(values: np.ndarray) -> np.ndarray:
    """Flag values that occurred earlier. Relies on Arrow assigning dictionary codes in order of first occurrence."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0

"""Nearest-centroid language identification with outlier rejection.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. Spherical k-means fits several
centroids per language to cover different writing styles. A text that is much further from its nearest centroid than
training texts of similar length is rejected, as its language was probably not in the training data.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.llm.arrays import to_matrix, iter_text_slices, limit_arrow_batch_size
from clickweir.llm.sampling import bounded_sample

UNDETERMINED = "und"
NUM_FEATURES = 1 << 16
MAX_NGRAM_LENGTH = 4
KMEANS_ITERATIONS = 5
# Texts are bucketed by log2 of their n-gram count.
LENGTH_BUCKETS = np.arange(32)
LOW_QUANTILE = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights and centroids, each with its language and a low quantile of training cosines per length bucket."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    low_cosines: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        lang_col: str = "lang",
        centroids: int = 4,
        sample_docs: int = 1500,
        sample_bytes: int = 16 << 20,
    ) -> "LanguageModel":
        """Train on rows with a language label and text containing a letter. Other rows and columns are ignored.

        Document frequencies are computed over all training rows. Each language's centroids are fitted in a single
        task, on at most ``sample_docs`` distinct texts totalling at most ``sample_bytes``.
        """
        limit_arrow_batch_size(docs.sparkSession)
        labelled = docs.select(
            F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")
        ).dropna()
        idf = _compute_idf(labelled)
        sample = bounded_sample(
            labelled,
            "text",
            sample_docs,
            (F.octet_length("text"), sample_bytes),
            per="lang",
        )
        fit_centroids = partial(_fit_spherical_kmeans, idf=idf, count=centroids)
        schema = "lang string, centroid array<float>, low_cosines array<double>"
        fitted = (
            sample.groupBy("lang")
            .applyInArrow(lambda texts: fit_centroids(texts), schema)
            .toArrow()
            .sort_by("lang")
        )
        vectors = np.ascontiguousarray(
            to_matrix(fitted["centroid"], NUM_FEATURES, np.float32).T
        )
        return cls(
            idf,
            fitted["lang"].to_pylist(),
            vectors,
            to_matrix(fitted["low_cosines"], len(LENGTH_BUCKETS)),
        )

    def identify(self, text: Column | str, strictness: float = 0.6) -> Column:
        """Return a struct column of ``lang``, ``score`` and ``rejected``, computed on the full text.

        ``lang`` is the language of the nearest centroid, with ties broken alphabetically, and ``score`` is the
        cosine similarity to it. A text is ``rejected`` if its score is below ``strictness`` times the low cosine
        quantile for its length. Texts that are null or contain no letters get ``und``, score 0 and are rejected.
        A model with no languages returns ``und`` and 0 for every text, but rejects only null or letterless ones.
        """

        @F.arrow_udf("struct<lang: string, score: double, rejected: boolean>")
        def language(texts: pa.Array) -> pa.Array:
            strings = (
                text
                for chunk in iter_text_slices(texts)
                for text in texts[chunk].to_pylist()
            )
            predictions = [self._judge(text, strictness) for text in strings]
            return pa.array(
                predictions,
                pa.struct(
                    {"lang": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
                ),
            )

        return language(text)

    def _judge(self, text: str | None, strictness: float) -> tuple[str, float, bool]:
        features, counts = _count_ngrams(text or "")
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, not len(features)
        cosines = _tf_idf(features, counts, self.idf) @ self.centroids.take(
            features, axis=0
        )
        nearest = cosines.argmax()
        baseline = np.interp(
            np.log2(counts.sum()), LENGTH_BUCKETS, self.low_cosines[nearest]
        )
        return (
            self.languages[nearest],
            min(float(cosines[nearest]), 1.0),
            bool(cosines[nearest] < strictness * baseline),
        )


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct hashed n-grams and their counts. Each run of non-letters collapses to one space."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    keep_mask = np.append(is_letter.any(), is_letter[1:] | is_letter[:-1])
    code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))[keep_mask]
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    features = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[offset:]) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> 16
        features.append(hashes.astype(np.uint16))
    sorted_features = np.sort(np.concatenate(features), kind="stable")
    run_ends = np.flatnonzero(
        np.append(sorted_features[1:] != sorted_features[:-1], len(sorted_features) > 0)
    )
    return sorted_features[run_ends], np.diff(run_ends, prepend=-1)


def _tf_idf(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return L2-normalised TF-IDF weights. Square-root term frequency stops a few common letters from dominating."""
    weights = np.sqrt(counts, dtype=np.float32) * idf[features]
    return weights / np.linalg.norm(weights)


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    """Compute smoothed IDF, weighting languages equally to avoid bias against the majority language in mixed texts."""
    counts = labelled.mapInArrow(
        _count_document_frequencies, "lang string, feature bigint, documents bigint"
    )
    totals = (
        counts.groupBy("lang", "feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    languages = totals.sort_by("lang")["lang"].unique()
    doc_counts = np.zeros((len(languages), NUM_FEATURES + 1))
    lang_idx = pc.index_in(totals["lang"], languages).to_numpy()
    doc_counts[lang_idx, totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    doc_freqs = (doc_counts[:, :NUM_FEATURES] + 1) / (doc_counts[:, NUM_FEATURES:] + 1)
    return (
        (1 - np.log(doc_freqs.mean(axis=0))).astype(np.float32)
        if len(languages)
        else np.ones(NUM_FEATURES, np.float32)
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count a partition's document frequencies per language. Index ``NUM_FEATURES`` holds the document total."""
    counts = defaultdict(lambda: np.zeros(NUM_FEATURES + 1, np.int64))
    for batch in batches:
        for chunk in iter_text_slices(batch["text"]):
            for lang, text in zip(
                batch["lang"][chunk].to_pylist(),
                batch["text"][chunk].to_pylist(),
                strict=True,
            ):
                features, _ = _count_ngrams(text)
                counts[lang][features] += 1
                counts[lang][NUM_FEATURES] += len(features) > 0
    for lang, doc_counts in counts.items():
        seen = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(seen)),
                "feature": seen,
                "documents": doc_counts[seen],
            }
        )


def _fit_spherical_kmeans(sample: pa.Table, idf: np.ndarray, count: int) -> pa.Table:
    """Run spherical k-means on the sampled texts of one language."""
    doc_ngrams = [
        ngrams
        for ngrams in map(_count_ngrams, sorted(sample["text"].to_pylist()))
        if len(ngrams[0])
    ]
    vectors = [
        (features, _tf_idf(features, counts, idf)) for features, counts in doc_ngrams
    ]
    centroids, low_cosines = [], []
    if vectors:
        assignments = np.random.default_rng(0).permutation(len(vectors)) % count
        for _ in range(KMEANS_ITERATIONS):
            sums = np.zeros((count, NUM_FEATURES), np.float32)
            for cluster_id, (features, weights) in zip(
                assignments, vectors, strict=True
            ):
                sums[cluster_id, features] += weights
            sums = sums[sums.any(axis=1)]
            centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
            cosines = np.array(
                [
                    centroids.take(features, axis=1) @ weights
                    for features, weights in vectors
                ]
            )
            assignments = cosines.argmax(axis=1)
        low_cosines = _low_cosine_quantiles(
            np.log2([counts.sum() for _, counts in doc_ngrams]).round(),
            cosines.max(axis=1),
        )
    return pa.table(
        {
            "lang": pa.repeat(sample["lang"][0], len(centroids)),
            "centroid": pa.array(list(centroids), pa.list_(pa.float32())),
            "low_cosines": pa.array(
                [low_cosines] * len(centroids), pa.list_(pa.float64())
            ),
        }
    )


def _low_cosine_quantiles(buckets: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Return a low quantile of the cosines per length bucket, interpolated to be non-decreasing from zero."""
    unique_buckets = np.unique(buckets)
    quantiles = [
        np.quantile(cosines[buckets == bucket], LOW_QUANTILE)
        for bucket in unique_buckets
    ]
    return np.interp(
        LENGTH_BUCKETS,
        [0, *unique_buckets],
        [0, *np.minimum.accumulate(quantiles[::-1])[::-1]],
    )

"""URL filtering: explicit allow/block rules first, then gradient-boosted trees on features of the URL string.

Feature extraction, training and scoring all run in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.llm.sampling import bounded_sample
from clickweir.operators.joins import lookup_join
from clickweir.session import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
NUM_FOLDS = 5
# Each suffix's block rate is smoothed towards the overall rate, which is weighted as this many URLs.
PRIOR_URLS = 10
SAMPLE_ROWS_PER_TASK = 25_000
# Words in the host names of gambling, adult, pharmacy, advertising and spam sites.
SUSPICIOUS_WORDS = tuple(
    "bet bets casino poker adult escort porn xxx pills viagra ads tracker spam warez".split()
)


class Rule(NamedTuple):
    """An allow/block rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased. Empty if there is no match."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``. Empty if there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH_PATTERN, 2)


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return a struct of ``rule`` and ``verdict`` for the longest matching rule, or null. Ties go to the first listed."""
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def is_known_bad(
    url: Column, rules: Sequence[Rule], words: Sequence[str] = SUSPICIOUS_WORDS
) -> Column:
    """Return a weak label for unlabelled crawls: true if a rule blocks the URL or a word of its host is in ``words``."""
    host = extract_host(url)
    is_suspicious = F.exists(F.split(host, "[^a-z]+"), lambda word: word.isin(*words))
    return is_suspicious | match_rule(host, extract_path(url), rules)[
        "verdict"
    ].eqNullSafe(BLOCK)


@dataclass(frozen=True)
class UrlModel:
    """URL classifier holding the fitted ``trees``, label counts per suffix and fold, and the overall block rate."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    prior: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        url_col: str = "url",
        label_col: str = "blocked",
        trees: int = 20,
        max_depth: int = 4,
        sample_rows: int = 100_000,
    ) -> "UrlModel":
        """Fit the model on labelled URLs. Rows with a null URL or label are ignored.

        Suffix statistics are computed over all rows, and the trees are fitted on at most ``sample_rows``
        distinct rows. If either class is missing, no trees are fitted and every URL is scored with the
        overall block rate, which is 0 for an empty input.
        """
        examples_df = labelled_df.select(
            F.col(url_col).alias("url"), F.col(label_col).cast("int").alias("label")
        ).dropna()
        exploded_suffixes = F.posexplode(F.array(*_suffixes())).alias("kind", "suffix")
        folds_df = examples_df.select(
            "label", _fold_id().alias("fold"), exploded_suffixes
        )
        url_counts = F.array(
            *(F.count_if(F.col("fold") == fold) for fold in range(NUM_FOLDS))
        )
        blocked_counts = F.array(
            *(
                F.count_if((F.col("fold") == fold) & (F.col("label") == 1))
                for fold in range(NUM_FOLDS)
            )
        )
        suffixes_df = materialize(
            folds_df.groupBy("kind", "suffix").agg(
                url_counts.alias("urls"), blocked_counts.alias("blocked")
            )
        )
        prior_model = cls(
            None, suffixes_df, examples_df.select(F.avg("label")).first()[0] or 0.0
        )
        if prior_model.prior in (0, 1):
            return prior_model

        sample_df = materialize(
            prior_model._with_features(bounded_sample(examples_df, "url", sample_rows))
        )
        # Feature binning depends on row order, so make the order deterministic.
        num_partitions = sample_df.count() // SAMPLE_ROWS_PER_TASK + 1
        sample_df = sample_df.repartitionByRange(
            num_partitions, "url"
        ).sortWithinPartitions("url")
        classifier = GBTClassifier(
            maxIter=trees,
            maxDepth=max_depth,
            stepSize=0.3,
            minInstancesPerNode=5,
            seed=0,
        )
        return cls(
            classifier.fit(sample_df.select("features", "label")),
            suffixes_df,
            prior_model.prior,
        )

    def judge(
        self,
        pages_df: DataFrame,
        rules: Sequence[Rule] = (),
        id_col: str = "page_id",
        url_col: str = "url",
        threshold: float = 0.5,
    ) -> DataFrame:
        """Classify each row, returning its id, ``host``, ``path``, matching ``rule``, ``verdict`` and ``block_score``.

        If no rule matches, a URL is blocked when its score, from 0 to 1, exceeds ``threshold``. A null URL is
        treated as empty. Every input row produces an output row, including duplicates and rows with a null id.
        Other columns are ignored.
        """
        url = F.coalesce(url_col, F.lit(""))
        urls_df = pages_df.select(
            id_col, url, extract_host(url), extract_path(url)
        ).toDF("id", "url", "host", "path")
        if self.trees is None:
            scored_df = urls_df.withColumn("block_score", F.lit(self.prior))
        else:
            scored_df = self.trees.transform(self._with_features(urls_df))
            scored_df = scored_df.withColumn(
                "block_score", vector_to_array(F.col("probability"))[1]
            )
        model_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
        verdict = F.coalesce("ruling.verdict", model_verdict).alias("verdict")
        with_rules_df = scored_df.withColumn(
            "ruling", match_rule(F.col("host"), F.col("path"), rules)
        )
        return with_rules_df.select(
            F.col("id").alias(id_col),
            "host",
            "path",
            "ruling.rule",
            verdict,
            "block_score",
        )

    def _with_features(self, urls_df: DataFrame) -> DataFrame:
        """Add ``features``. Suffix statistics exclude a URL's own fold to prevent target leakage."""

        def count_out_of_fold(col_name: str) -> Column:
            counts = F.col(col_name)
            return F.coalesce(
                sum(counts[fold] for fold in range(NUM_FOLDS))
                - F.get(counts, _fold_id()),
                F.lit(0),
            )

        urls_df = urls_df.withColumn(
            "features",
            F.array(*lexical_features(F.col("url")).values()).cast("array<double>"),
        )
        for kind, suffix in enumerate(_suffixes()):
            suffix_counts_df = self.suffixes.filter(F.col("kind") == kind).drop("kind")
            url_count = count_out_of_fold("urls")
            blocked_count = count_out_of_fold("blocked")
            suffix_features = F.array(
                F.log1p(url_count),
                (blocked_count + PRIOR_URLS * self.prior) / (url_count + PRIOR_URLS),
            )
            urls_df = lookup_join(
                urls_df.withColumn("suffix", suffix),
                suffix_counts_df,
                ["suffix"],
                "left",
            )
            urls_df = urls_df.withColumn(
                "features", F.concat("features", suffix_features)
            ).drop("suffix", "urls", "blocked")
        return urls_df.withColumn("features", array_to_vector(F.col("features")))


def lexical_features(url: Column) -> dict[str, Column]:
    """Return numeric features of the URL string, keyed by name."""
    host, path, query = (
        extract_host(url),
        extract_path(url),
        F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1),
    )

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def match_ratio(text: Column, pattern: str) -> Column:
        return count_matches(text, pattern) / F.greatest(F.length(text), F.lit(1))

    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "digit_ratio": match_ratio(url, "[0-9]"),
        "host_digit_ratio": match_ratio(host, "[0-9]"),
        "symbol_ratio": match_ratio(url, "[^0-9A-Za-z]"),
        "entropy": _entropy(url),
        "parameters": count_matches(query, "[^&]+"),
        "filled_parameters": count_matches(query, "=[^&]+"),
    }


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of ``text`` in bits per character."""
    characters = F.array_remove(F.array_distinct(F.split(text, "")), "")
    probabilities = F.transform(
        characters,
        lambda character: 1 - F.length(F.replace(text, character)) / F.length(text),
    )
    return F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))


def _suffixes() -> list[Column]:
    """Return the last one, two and three labels of the host, and the file extension of the path."""
    host = extract_host(F.col("url"))
    path = extract_path(F.col("url"))
    return [
        *(F.substring_index(host, ".", -num_labels) for num_labels in (1, 2, 3)),
        F.regexp_extract(path, r"\.\w{1,5}$", 0),
    ]


def _fold_id() -> Column:
    return F.pmod(F.hash("url"), F.lit(NUM_FOLDS))

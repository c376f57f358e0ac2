"""Shared model helpers: time-based holdout, classifier training, scoring and evaluation."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.functions.times import DAY, period_index

REGULARIZATION = 0.01
SCORE_DECIMALS = 6


def with_age_in_days(events_df: DataFrame) -> DataFrame:
    """Add ``age``, the number of UTC days between an event and the last day with events. Age 0 is the holdout day."""
    day = period_index("ts", DAY)
    last_day = events_df.agg(F.max(day)).first()[0]
    return events_df.withColumn("age", F.lit(last_day).cast("long") - day)


def fit_classifier(
    examples_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression on the boolean ``label_col``.

    One all-zero example per class is added as a prior, so fitting succeeds even if a class is missing.
    """
    zero_features = [F.lit(0.0)] * len(feature_cols)
    prior_df = examples_df.sparkSession.range(2, numPartitions=1).select(
        *zero_features, "id"
    )
    train_df = examples_df.select(
        *feature_cols, F.col(label_col).cast("double").alias("label")
    ).union(prior_df)
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    regression = LogisticRegression(regParam=REGULARIZATION, maxIter=50, tol=1e-4)
    return Pipeline(stages=[assembler, regression]).fit(train_df)


def with_score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``score``, the positive-class probability, rounded to remove floating-point noise between runs."""
    score = F.round(vector_to_array(F.col("probability"))[1], SCORE_DECIMALS)
    return model.transform(df).select(*df.columns, score.alias("score"))


def evaluate_classifier(scored_df: DataFrame, label_col: str) -> DataFrame:
    """Return one row with ``positives``, ``negatives`` and ``roc_auc``, which is null if a class is missing."""
    class_counts = scored_df.agg(
        F.count_if(label_col), F.count_if(~F.col(label_col))
    ).first()
    roc_auc = None
    if all(class_counts):
        labelled_df = scored_df.select(
            "score", F.col(label_col).cast("double").alias("label")
        )
        roc_auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
            labelled_df
        )
    metrics = *(F.lit(count).cast("long") for count in class_counts), F.lit(
        roc_auc
    ).cast("double")
    return (
        scored_df.sparkSession.range(1, numPartitions=1)
        .select(*metrics)
        .toDF("positives", "negatives", "roc_auc")
    )

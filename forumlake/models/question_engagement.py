"""Predict a question's points from features that its author controls: tags, timing and wording."""

import math
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expr,
    lit,
    log,
    lower,
    regexp_extract_all,
    when,
)

from forumlake.engagement.velocity import points
from forumlake.functions.posts import is_question, tag_list
from forumlake.functions.times import moment
from forumlake.sources.literals import literal_table
from forumlake.sources.scratch import ScratchSpace

TAG_BUCKETS, WORD_BUCKETS = 1 << 14, 1 << 10
# L2 penalty strength as an equivalent number of questions. It shrinks the coefficients of rare tags toward zero.
PENALTY_QUESTIONS = 2.0

# Scalar question features, scaled to roughly the same spread as a binary feature.
MEASURES = {
    "age": "log1p(age_seconds / 86400)",
    "hour_sine": "sin(hour(creation_date) * pi() / 12)",
    "hour_cosine": "cos(hour(creation_date) * pi() / 12)",
    "early_afternoon": "hour(creation_date) BETWEEN 14 AND 15",
    "weekend": "weekday(creation_date) >= 5",
    "untagged": "size(tag_names) = 0",
    "several_tags": "size(tag_names) BETWEEN 3 AND 5",
    "many_tags": "size(tag_names) > 5",
    "title_length": "log1p(length(title))",
    "title_asks": "endswith(title, '?')",
    "body_length": "log1p(octet_length(body))",
    "has_code": "contains(body, '<code>')",
    "has_link": "contains(body, '<a ')",
}
_OUTPUT_COLUMNS = ("question_id", "data_split", "log_points")


@dataclass(frozen=True)
class EngagementModel:
    """Ridge regression of log points, with its feature table in `questions`. `fitted` is None without training data.

    Tags and title words use feature hashing, which needs no vocabulary and handles unseen terms.
    """

    questions: DataFrame
    fitted: LinearRegressionModel | None

    @classmethod
    def fit(cls, posts: DataFrame, as_of: datetime, test_from: datetime) -> Self:
        """Build features for questions with positive points before `as_of`, and train on those before `test_from`.

        The text is scanned once, and only the features derived from it are stored.
        """
        features_df, counts = ScratchSpace(
            posts.sparkSession, "question_features"
        ).save_and_measure(
            _with_features(_prepare_questions(posts, as_of, test_from)),
            train=expr("count_if(data_split = 'train')"),
        )
        if not counts["train"]:
            return cls(features_df, None)
        regression = LinearRegression(
            labelCol="log_points",
            regParam=PENALTY_QUESTIONS / counts["train"],
            standardization=False,
            solver="l-bfgs",
            tol=1e-3,
        )
        return cls(
            features_df, regression.fit(features_df.filter("data_split = 'train'"))
        )

    def predictions(self) -> DataFrame:
        """Return each question's `data_split` ('train' or 'test') with its actual and predicted log points."""
        if self.fitted is None:
            scored_df = self.questions.withColumn("prediction", lit(0.0))
        else:
            scored_df = self.fitted.transform(self.questions)
        return scored_df.selectExpr(
            *_OUTPUT_COLUMNS, "prediction AS predicted_log_points"
        )

    def effects(self) -> DataFrame:
        """Return each scalar feature's training mean and the multiplicative effect of a one-unit increase on points.

        Effects assume that tags, title words and all other features are held constant.
        """
        weights = (
            []
            if self.fitted is None
            else self.fitted.coefficients.toArray()[: len(MEASURES)].tolist()
        )
        factors = [
            (name, math.exp(weight))
            for name, weight in zip(MEASURES, weights, strict=False)
        ]
        means = self.questions.filter("data_split = 'train'").agg(
            *(avg(name).alias(name) for name in MEASURES)
        )
        return means.unpivot([], list(MEASURES), "measure", "mean").join(
            literal_table(
                means.sparkSession, factors, "measure string, points_factor double"
            ),
            "measure",
        )


def _prepare_questions(
    posts: DataFrame, as_of: datetime, test_from: datetime
) -> DataFrame:
    asked_at = col("creation_date")
    title_words = regexp_extract_all(lower("title"), lit(r"[^\s?,.!]+"), 0)
    return (
        posts.filter(is_question() & (points() > 0) & (asked_at < moment(as_of)))
        .withColumn("tag_names", coalesce(tag_list(), array()))
        .withColumn("age_seconds", (moment(as_of) - asked_at).cast("bigint"))
        .select(
            col("id").alias("question_id"),
            when(asked_at < moment(test_from), "train")
            .otherwise("test")
            .alias("data_split"),
            log(points()).alias("log_points"),
            "tag_names",
            coalesce(title_words, array()).alias("title_words"),
            *(
                expr(f"coalesce(double({feature_expr}), 0) AS {name}")
                for name, feature_expr in MEASURES.items()
            ),
        )
    )


def _with_features(questions: DataFrame) -> DataFrame:
    """Assemble `features`, L1-normalising tags to average their effects and L2-normalising title words for length."""
    stages = [
        HashingTF(inputCol="tag_names", outputCol="tag_flags", numFeatures=TAG_BUCKETS),
        Normalizer(inputCol="tag_flags", outputCol="tag_vector", p=1.0),
        HashingTF(
            inputCol="title_words", outputCol="word_counts", numFeatures=WORD_BUCKETS
        ),
        Normalizer(inputCol="word_counts", outputCol="word_vector", p=2.0),
        VectorAssembler(
            inputCols=[*MEASURES, "tag_vector", "word_vector"], outputCol="features"
        ),
    ]
    return (
        PipelineModel(stages)
        .transform(questions)
        .select(*_OUTPUT_COLUMNS, *MEASURES, "features")
    )

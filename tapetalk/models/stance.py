"""Classify comments as bullish, neutral or bearish with a model trained on reader labels.

The model is naive Bayes over a comment's distinct words and its bucketed lexicon score. It is
trained by one aggregation and applied by one join. Weights are integers, so predictions are
identical across duplicate texts and reruns, regardless of partitioning.

Each task holds its comments' texts and weight sums, so the task count scales with the input size.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    explode_outer,
    lit,
    log,
    map_from_entries,
    rint,
    signum,
    sort_array,
    struct,
    transform_values,
    try_divide,
    when,
)

from tapetalk.functions.text import lower_tokens
from tapetalk.functions.times import timestamp_literal
from tapetalk.operators.comments import (
    join_labels,
    drop_comment_stubs,
    select_comment_texts,
)
from tapetalk.operators.joins import join_lookup
from tapetalk.operators.scoring import score_comments
from tapetalk.operators.sizes import estimate_task_count
from tapetalk.stores.scratch import checkpointed

# Added to every comment, so its weights are the class priors. Tokens are never empty, so it cannot collide.
_PRIOR_TERM = ""
_SCORE_BAND_UNITS = 3_400
_WEIGHT_UNITS = 1_000_000

# Bytes of stored comments per task. Comments grow to many times this size once exploded into terms.
TASK_BYTES_KEY = "spark.tapetalk.stance.taskBytes"
_DEFAULT_TASK_BYTES = 4 << 20


def _get_task_count(comments: DataFrame) -> int:
    return estimate_task_count(
        comments,
        int(comments.sparkSession.conf.get(TASK_BYTES_KEY, str(_DEFAULT_TASK_BYTES))),
    )


def with_train_test_split(
    comments: DataFrame, labels: DataFrame, train_before: date | datetime
) -> DataFrame:
    """Return non-stub comments with their ``stance`` label and a ``role``: train, test or unlabelled."""
    role = (
        when(col("stance").isNull(), "unlabelled")
        .when(col("fetched_at") < timestamp_literal(train_before), "train")
        .otherwise("test")
    )
    return join_labels(
        drop_comment_stubs(comments), labels, "left", _get_task_count(comments)
    ).withColumn("role", role)


def _terms(comments: DataFrame, lexicon: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per comment and term. Score bucket terms contain a space to distinguish them from words."""
    texts = (
        select_comment_texts(comments, *keep_cols)
        .repartition(_get_task_count(comments), "comment_id")
        .distinct()
    )
    words = texts.select(
        "comment_id", *keep_cols, array_distinct(lower_tokens("body")).alias("terms")
    )
    score = col("score_units")
    bucket = concat(
        lit("score "),
        (signum(score) * ceil(F.abs(score) / _SCORE_BAND_UNITS)).cast("int"),
    )
    buckets = score_comments(texts, lexicon).select(
        "comment_id", *keep_cols, array(bucket, lit(_PRIOR_TERM))
    )
    terms = words.union(buckets).select(
        "comment_id", *keep_cols, explode_outer("terms").alias("term")
    )
    return terms.filter(col("term").isNotNull())


@dataclass(frozen=True)
class StanceModel:
    """Naive Bayes classifier. ``weights`` has one row per ``term``, mapping stance to log weight in millionths."""

    weights: DataFrame

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        lexicon: DataFrame,
        min_comments: int = 2,
        smoothing: float = 50.0,
        damping: float = 0.7,
    ) -> StanceModel:
        """Fit the model on comments labelled with a ``stance``.

        Terms must appear in at least ``min_comments`` comments. Each gets ``smoothing`` pseudocounts
        distributed by class prior, which shrinks the weights of rare terms. ``damping`` offsets
        the overconfidence caused by the independence assumption.
        """
        counts_by_stance = map_from_entries(collect_list(struct("stance", "count")))
        counts = checkpointed(
            _terms(examples, lexicon, "stance")
            .groupBy("term", "stance")
            .count()
            .groupBy("term")
            .agg(counts_by_stance.alias("counts"), F.sum("count").alias("total"))
            .filter((col("total") >= min_comments) | (col("term") == _PRIOR_TERM))
        )
        class_counts = counts.filter(col("term") == _PRIOR_TERM)
        priors = class_counts.select(
            transform_values("counts", lambda _, n: n / col("total"))
        ).scalar()

        def compute_weight(stance, prior):
            smoothed_count = coalesce(col("counts")[stance], lit(0)) + smoothing * prior
            log_lift = damping * log(
                smoothed_count / (col("total") + smoothing) / prior
            )
            weight = when(col("term") == _PRIOR_TERM, log(prior)).otherwise(log_lift)
            return rint(weight * _WEIGHT_UNITS).cast("bigint")

        with_priors = counts.withColumn("shares", priors)
        return cls(
            with_priors.select(
                "term", transform_values("shares", compute_weight).alias("weights")
            )
        )

    def save(self, path: str) -> None:
        self.weights.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> StanceModel:
        return cls(
            spark.read.schema("term string, weights map<string, bigint>").parquet(path)
        )

    def predict(
        self, comments: DataFrame, lexicon: DataFrame, *keep_cols: str
    ) -> DataFrame:
        """Return each comment's ``predicted_stance`` and ``confidence``; both are null if the model is empty."""
        terms = _terms(comments, lexicon, *keep_cols)
        num_tasks = _get_task_count(comments)
        weighted_terms = join_lookup(
            terms,
            self.weights,
            ["term"],
            "left",
            spread_by="comment_id",
            tasks=num_tasks,
        )
        max_score = col("best.sum")
        normalizer = aggregate(
            "sums",
            lit(0.0),
            lambda acc, score: acc + exp((score - max_score) / _WEIGHT_UNITS),
        )
        return (
            weighted_terms.repartition(num_tasks, "comment_id")
            .select(
                "comment_id",
                *keep_cols,
                explode_outer("weights").alias("option", "weight"),
            )
            .groupBy("comment_id", *keep_cols, "option")
            .agg(F.sum("weight").alias("sum"))
            .groupBy("comment_id", *keep_cols)
            .agg(
                F.max(struct("sum", "option")).alias("best"),
                sort_array(collect_list("sum")).alias("sums"),
            )
            .withColumns(
                {
                    "predicted_stance": col("best.option"),
                    "confidence": try_divide(lit(1), normalizer),
                }
            )
            .drop("best", "sums")
        )

"""Predict low review scores from comment text."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.measures import null_to_zero
from lakemart.functions.times import timestamp_ntz_literal
from lakemart.models.marts import LOW_REVIEW_SCORE
from lakemart.models.staging import stg_order_reviews
from lakemart.operators.joins import join_aggregated
from lakemart.session import checkpoint

# Pseudo-count of average comments added to each word, which shrinks the weights of rare words toward zero.
WORD_PRIOR_COMMENTS = 10


def build_review_features(order_reviews: DataFrame, cutoff: date) -> DataFrame:
    """Build ``is_low``, distinct ``words`` and the ``past`` flag for deduplicated reviews with a date and comment."""
    comment_col = "review_comment_message"
    # Tokenize into runs of letters or digits; each symbol, such as an emoji, is a separate token.
    words = F.regexp_extract_all(
        F.lower(comment_col), F.lit(r"[\p{L}\p{M}\p{N}]+|\p{So}"), 0
    )
    return (
        stg_order_reviews(order_reviews, comment_col)
        .filter((F.trim(comment_col) != "") & F.col("review_created_at").isNotNull())
        .select(
            "order_id",
            (F.col("review_score") <= LOW_REVIEW_SCORE).alias("is_low"),
            F.array_distinct(words).alias("words"),
            (F.col("review_created_at") < timestamp_ntz_literal(cutoff)).alias("past"),
        )
    )


def predict_low_review_probability(reviews: DataFrame) -> DataFrame:
    """Train naive Bayes on pre-cutoff reviews and predict the probability of a low score for the rest.

    Word weights are joined rather than collected, so vocabulary size is not limited by driver memory.
    """
    reviews = checkpoint(reviews)
    train_df = reviews.filter("past AND is_low IS NOT NULL")
    [totals] = train_df.agg(
        F.count("*").alias("reviews"),
        F.count_if("is_low").alias("low_reviews"),
        null_to_zero(F.sum(F.size("words"))).alias("words"),
        null_to_zero(F.sum(F.when(F.col("is_low"), F.size("words")))).alias(
            "low_words"
        ),
    ).collect()
    prior_log_odds = math.log(
        (totals.low_reviews + 1) / (totals.reviews - totals.low_reviews + 1)
    )
    low_share = (totals.low_words + 1) / (totals.words + 2)

    low_frequency = F.count_if("is_low") / low_share + WORD_PRIOR_COMMENTS
    other_frequency = (
        F.count_if(~F.col("is_low")) / (1 - low_share) + WORD_PRIOR_COMMENTS
    )
    weights = (
        train_df.select("is_low", F.explode("words").alias("word")).groupBy("word")
        # Decimal sums are order-independent, so identical comments get identical probabilities.
        .agg(
            F.log(low_frequency / other_frequency).cast("decimal(8,6)").alias("weight")
        )
    )
    words = reviews.filter("NOT past").select(
        "order_id", "is_low", F.explode_outer("words").alias("word")
    )
    log_odds = null_to_zero(F.sum("weight")).cast("double") + prior_log_odds
    return (
        join_aggregated(words, weights, "word")
        .groupBy("order_id", "is_low")
        .agg((1 / (1 + F.exp(-log_odds))).alias("low_probability"))
    )

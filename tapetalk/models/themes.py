"""Topic modelling of stock comments with latent Dirichlet allocation (LDA).

A single comment is too short to infer topics from, so each stock's comments are pooled into monthly
documents. These are built as word counts, never as text, so a dominant stock does not inflate them. The
vocabulary is all words concentrated in particular stocks, which excludes filler without a stop word list.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    from_json,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

from tapetalk.functions.text import words
from tapetalk.functions.times import truncate_to_month
from tapetalk.operators.comments import drop_comment_stubs, select_comment_texts
from tapetalk.operators.joins import join_dictionary
from tapetalk.operators.mentions import mentioned_stocks, with_matches
from tapetalk.operators.ordered import with_row_number, top_n_per_group
from tapetalk.operators.sizes import repartition_and_sort
from tapetalk.stores.scratch import checkpointed, materialize_with_metrics

_RESULT_SCHEMA = (
    "stock string, topic_rank int, topic int, topic_share double, top_words string"
)

# Document size at which words get half weight. Downweighting stops high-volume stocks from dominating every topic.
_HALF_WEIGHT_SIZE = 500


def stock_themes(
    comments: DataFrame,
    watchlist: DataFrame,
    topics: int = 24,
    per_stock: int = 3,
    seed: int = 1,
) -> DataFrame:
    """Return each stock's top topics, with their top words and share of the stock's in-vocabulary words.

    Set ``topics`` to about twice the expected number of themes. Extra topics stay unused, whereas
    too few merge unrelated themes.
    """
    counts, count_metrics = materialize_with_metrics(
        _word_counts(comments, watchlist), size=F.count("*")
    )
    informative_terms = _select_informative_words(counts).select(
        lit(0).alias("list"), "term"
    )
    indexed_terms = with_row_number(
        informative_terms, ["list"], ["term"], "number"
    ).selectExpr("term", "int(number - 1) AS index")
    vocabulary, vocab_metrics = materialize_with_metrics(
        indexed_terms, size=F.count("*")
    )
    if not vocab_metrics["size"]:
        return comments.sparkSession.createDataFrame([], _RESULT_SCHEMA).limit(0)

    weights = transform(
        "bag.uses",
        lambda count: count * _HALF_WEIGHT_SIZE / (_HALF_WEIGHT_SIZE + col("size")),
    )
    docs = (
        join_dictionary(counts, vocabulary, "term")
        .groupBy("stock", "month")
        .agg(
            F.sum("uses").alias("size"),
            sort_array(collect_list(struct("index", "uses"))).alias("bag"),
        )
        .select(
            "stock",
            "month",
            "size",
            _sparse_vector(vocab_metrics["size"], col("bag.index"), weights).alias(
                "features"
            ),
        )
    )
    docs = checkpointed(
        repartition_and_sort(docs, count_metrics["size"], "stock", "month")
    )
    model = LDA(
        k=topics, seed=seed, maxIter=25, subsamplingRate=1.0, learningOffset=1.0
    ).fit(docs)

    top_words = array_join(
        sort_array(collect_list(struct("place", "term")))["term"], " "
    )
    topic_words = (
        model.describeTopics(8)
        .select("topic", posexplode("termIndices").alias("place", "index"))
        .join(vocabulary, "index")
        .groupBy("topic")
        .agg(top_words.alias("top_words"))
    )
    topic_mixture = posexplode(vector_to_array("topicDistribution")).alias(
        "topic", "share"
    )
    topic_shares = (
        model.transform(docs)
        .select("stock", "size", topic_mixture)
        .groupBy("stock", "topic")
        .agg((F.sum(col("share") * col("size")) / F.sum("size")).alias("topic_share"))
    )
    top_topics = top_n_per_group(
        topic_shares, ["stock"], [desc("topic_share"), "topic"], per_stock, "topic_rank"
    )
    return top_topics.join(broadcast(topic_words), "topic").select(
        "stock", "topic_rank", "topic", "topic_share", "top_words"
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via JSON, since Spark has no built-in function to construct one."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return from_json(to_json(struct(vector)), StructType().add("vector", VectorUDT()))[
        "vector"
    ]


def _word_counts(comments: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Count comments containing each word, per stock and month. Each comment is split evenly across its stocks."""
    matched = with_matches(
        select_comment_texts(drop_comment_stubs(comments), "comment_date"),
        watchlist,
        keep_text=True,
    )
    stock_words = explode(words(concat_ws(" ", "ticker", "company")))
    texts = matched.select(
        truncate_to_month("comment_date").alias("month"),
        mentioned_stocks().alias("stocks"),
        "body",
    )
    terms = texts.withColumn("term", explode(words("body")))
    return (
        join_dictionary(
            terms, watchlist.select(stock_words.alias("term")), "term", "left_anti"
        )
        .withColumn("stock", explode("stocks"))
        .groupBy("stock", "month", "term")
        .agg(F.sum(1 / F.size("stocks")).alias("uses"))
    )


def _select_informative_words(counts: DataFrame, min_stocks: int = 3) -> DataFrame:
    """Select words whose distribution across stocks differs significantly from the overall distribution.

    A word's G statistic must exceed three times its number of stocks, well above the value expected by chance.
    """
    counts_by_stock = counts.groupBy("stock", "term").agg(F.sum("uses").alias("uses"))
    stock_totals = counts.groupBy("stock").agg(F.sum("uses").alias("size"))
    corpus_total = counts.agg(F.sum("uses")).scalar()
    observed, total = col("uses"), F.sum("uses")
    g_statistic = 2 * (
        F.sum(observed * log(observed / col("size")))
        - total * log(total / F.max("all_uses"))
    )
    return (
        join_dictionary(counts_by_stock, stock_totals, "stock")
        .withColumn("all_uses", corpus_total)
        .groupBy("term")
        .agg(
            F.round(g_statistic, 6).alias("surprise"),
            F.count("*").alias("stocks"),
            total.alias("total"),
        )
        .withColumn("excess", col("surprise") - 3 * col("stocks"))
        .filter((col("stocks") >= min_stocks) & (col("excess") > 0))
    )

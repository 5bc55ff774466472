"""Tests for the models against held-out data, known patterns and their mathematical definitions.

All comment text defined in this module is synthetic.
"""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest

from tapetalk.models.direction import forecast_direction
from tapetalk.models.risk import cluster_by_risk
from tapetalk.models.senses import drop_false_mentions, classify_mentions
from tapetalk.models.stance import TASK_BYTES_KEY, StanceModel
from tapetalk.models.themes import stock_themes
from tapetalk.models.volume import forecast_volume
from tapetalk.operators.sizes import BROADCAST_LIMIT
from tapetalk.plans import forum_sql, models, signals_sql
from tapetalk.schemas import COMMENTS, WATCHLIST
from tests.builders import make_comment, frame
from tests.compare import assert_rows, collect_rows
from tests.sessions import session_with

DAY = date(2024, 9, 1)


def date_at_offset(days: int) -> date:
    return DAY + timedelta(days=days)


def test_stance_model_beats_majority_baseline_on_held_out_labels(
    spark, duck, sample_folder
):
    labels = dict(
        duck(sample_folder)
        .sql("SELECT comment_id, stance FROM comment_labels")
        .fetchall()
    )
    predictions = collect_rows(models.comment_stance_model(spark, sample_folder))
    held_out = [
        (labels[comment_id], stance)
        for comment_id, split, stance, _ in predictions
        if split == "test"
    ]
    majority_count = max(Counter(label for label, _ in held_out).values())
    assert sum(
        label == stance for label, stance in held_out
    ) >= majority_count + 0.15 * len(held_out)
    assert all(0 < confidence <= 1 for *_, confidence in predictions)


def test_reloaded_stance_model_classifies_slang_and_scores_identical_texts_equally(
    spark, lexicon, tmp_path
):
    examples = [
        (n, *[("to the moon", "bullish"), ("so rekt", "bearish")][n % 2])
        for n in range(200)
    ]
    labelled = frame(spark, "comment_id bigint, body string, stance string", examples)
    StanceModel.fit(labelled, lexicon).save(f"{tmp_path}/model")

    bodies = [(1, "Moon!"), (1, "Moon!"), (2, "Moon!"), (3, "rekt"), (4, None), (5, "")]
    texts = frame(spark, "comment_id bigint, body string", bodies)
    rows = sorted(
        collect_rows(
            StanceModel.load(spark, f"{tmp_path}/model").predict(texts, lexicon)
        )
    )
    duplicated, single, bearish, missing, blank = (row[1:] for row in rows)
    assert duplicated == single and missing == blank
    assert (single[0], bearish[0], blank[1]) == ("bullish", "bearish", 0.5)


def test_stance_model_supports_many_classes(spark, lexicon):
    examples = [(n, f"word{n % 101}", f"stance {n % 101}") for n in range(303)]
    labelled = frame(spark, "comment_id bigint, body string, stance string", examples)
    predictions = StanceModel.fit(labelled, lexicon).predict(labelled, lexicon)
    assert_rows(
        predictions.drop("confidence"), [(n, stance) for n, _, stance in examples]
    )


@pytest.mark.parametrize("settings", [{}, {BROADCAST_LIMIT: "-1"}])
def test_stance_prediction_limits_comments_per_partition(
    spark, lexicon, tmp_path, settings
):
    # Generate synthetic comments.
    count = 200 * spark.sparkContext.defaultParallelism
    columns = [
        "id AS comment_id",
        "concat('word', id % 2) AS body",
        "string(id % 2) AS stance",
    ]
    spark.range(count).selectExpr(*columns).write.parquet(f"{tmp_path}/comments")
    total_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("comments/*.parquet")
    )
    session = session_with(
        spark, settings | {TASK_BYTES_KEY: str(50 * total_bytes // count)}
    )
    comments = session.read.parquet(f"{tmp_path}/comments")

    predictions = StanceModel.fit(comments, lexicon).predict(comments, lexicon)
    rows = collect_rows(
        predictions.selectExpr(
            "comment_id", "predicted_stance", "spark_partition_id() AS task"
        )
    )
    assert sorted(row[:2] for row in rows) == [(n, str(n % 2)) for n in range(count)]
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 100


def test_direction_model_matches_l2_logistic_regression(spark, duck, awkward_folder):
    sql = f"SELECT * FROM ({signals_sql.SENTIMENT_BEFORE_TRADING_DAY}) WHERE prior_sentiment IS NOT NULL"
    rows = duck(awkward_folder).sql(sql).fetchall()
    features = np.array(
        [(1, sentiment, np.log1p(count)) for *_, count, sentiment in rows]
    )
    labels = np.array([daily_return > 0 for _, _, daily_return, *_ in rows])
    train_mask = np.array([day < models.TRAIN_BEFORE for _, day, *_ in rows])

    x = features[train_mask]
    y = labels[train_mask]
    penalty = np.diag([0, 0.01, 0.01])
    weights = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T * (p * (1 - p)) @ x / len(x) + penalty
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(x) + penalty @ weights)

    probabilities = (1 / (1 + np.exp(-features @ weights))).tolist()
    expected = [
        (*row[:2], row[2] > 0, p)
        for row, p, is_train in zip(rows, probabilities, train_mask)
        if not is_train
    ]
    assert_rows(
        models.next_day_direction_model(spark, awkward_folder), expected, tolerance=1e-7
    )


def test_direction_forecast_is_null_for_single_class_training_data(spark):
    schema = "ticker string, trade_date date, daily_return double, comment_count bigint, prior_sentiment double"
    trading_days = frame(
        spark, schema, [("A", DAY, 0.1, 1, 0.5), ("A", date_at_offset(1), -0.1, 1, 0.5)]
    )
    assert_rows(
        forecast_direction(trading_days, date_at_offset(1)),
        [("A", date_at_offset(1), False, None)],
    )


def test_risk_clustering_converges_and_is_deterministic(spark, sample_folder):
    rows = sorted(
        collect_rows(models.ticker_risk_segments(spark, sample_folder)),
        key=lambda row: row[1],
    )
    points = np.array([row[1:3] for row in rows])
    segments = np.array([row[3] for row in rows])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(3)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert (squared_distances.argmin(axis=1) == segments).all() and (
        np.diff(centroids[:, 0]) > 0
    ).all()
    baseline_sse = sum(
        ((tercile - tercile.mean(axis=0)) ** 2).sum()
        for tercile in np.array_split(points, 3)
    )
    assert squared_distances.min(axis=1).sum() <= 1.5 * baseline_sse
    assert_rows(models.ticker_risk_segments(spark, sample_folder), rows)


@pytest.mark.parametrize(
    "sizes, segments",
    [
        ([1, 1, 1], [0, 0, 0]),
        ([5, 1, 5, 1], [1, 0, 1, 0]),
        ([1] * 20 + [2, 9], [0] * 20 + [1, 2]),
    ],
)
def test_segment_count_is_reduced_only_with_too_few_distinct_points(
    spark, sizes, segments
):
    rows = [
        (f"T{n}", size * (-1) ** day / 64)
        for n, size in enumerate(sizes)
        for day in range(20)
    ]
    clustered = cluster_by_risk(
        frame(spark, "ticker string, daily_return double", rows)
    )
    assert_rows(
        clustered.select("ticker", "segment"),
        [(f"T{n}", segment) for n, segment in enumerate(segments)],
    )


def test_volume_forecast_beats_naive_baseline_without_lookahead(spark, watchlist):
    rng = np.random.default_rng(2)
    counts = {
        (stock, date_at_offset(n)): int(
            rng.poisson(rate * (0.3 if date_at_offset(n).weekday() > 4 else 1))
        )
        for stock, rate in (("AAPL", 60), ("TSLA", 20), ("INTC", 3))
        for n in range(75)
    }

    def run_forecast(daily_counts: dict) -> dict:
        rows = [(*key, count) for key, count in daily_counts.items() if count]
        df = frame(spark, "stock string, comment_date date, comment_count bigint", rows)
        return {
            row[:2]: row[2:]
            for row in collect_rows(
                forecast_volume(df, watchlist, date_at_offset(60), date_at_offset(74))
            )
        }

    forecasts = run_forecast(counts)
    assert len(forecasts) == 4 * 15 and forecasts["BRK-B", date_at_offset(60)] == (
        0,
        0.0,
    )
    model_error = sum(
        abs(actual - predicted) for actual, predicted in forecasts.values()
    )
    naive_error = sum(
        abs(row[0] - counts.get((stock, day - timedelta(days=1)), 0))
        for (stock, day), row in forecasts.items()
    )
    assert model_error < 0.8 * naive_error

    perturbed = run_forecast(
        {
            key: 999 if key[1] >= date_at_offset(65) else count
            for key, count in counts.items()
        }
    )
    assert all(
        perturbed[key][1] == forecasts[key][1]
        for key in forecasts
        if key[1] <= date_at_offset(65)
    )


def test_volume_forecast_trains_on_full_history(spark, watchlist):
    old_dates = [date_at_offset(-n) for n in range(500, 730)]
    rows = [("TSLA", day, 100 if day.weekday() == 0 else 1) for day in old_dates] + [
        ("TSLA", date(1970, 1, 1), 1)
    ]
    rows += [("AAPL", date_at_offset(-n), 10) for n in range(40)]
    counts = frame(spark, "stock string, comment_date date, comment_count bigint", rows)
    forecasts = forecast_volume(counts, watchlist, DAY, date_at_offset(1)).filter(
        "stock = 'AAPL'"
    )
    (*_, sunday), (*_, monday) = sorted(collect_rows(forecasts))
    assert monday > 5 * sunday


def test_volume_forecast_is_no_worse_than_naive_baseline_on_sample_data(
    spark, duck, sample_folder
):
    sql = f"SELECT stock, comment_date, comment_count FROM ({forum_sql.DAILY_COUNTS})"
    counts = {row[:2]: row[2] for row in duck(sample_folder).sql(sql).fetchall()}
    forecasts = collect_rows(models.mention_volume_forecast(spark, sample_folder))
    naive_error = sum(
        abs(actual - counts.get((stock, day - timedelta(days=1)), 0))
        for stock, day, actual, _ in forecasts
    )
    assert (
        sum(abs(actual - predicted) for *_, actual, predicted in forecasts)
        <= naive_error
    )


def test_finds_rare_theme_among_high_frequency_words(spark):
    frequent_words = ["".join(letters) for letters in product("abcdefghi", repeat=3)]
    themes = [
        (frequent_words[:350], 40),
        (frequent_words[350:700], 40),
        (["barrels", "rigs", "wells", "crude"], 3),
    ]
    tickers = [f"ST{n}" for n in range(12)]
    bodies = [
        " ".join([ticker, *words])
        for ticker, (words, count) in zip(tickers, themes * 4)
        for _ in range(count)
    ]
    comments = frame(
        spark, COMMENTS, [make_comment(n, body) for n, body in enumerate(bodies)]
    )
    watchlist = frame(
        spark, WATCHLIST, [(ticker, "", n) for n, ticker in enumerate(tickers)]
    )

    top_words = dict(
        collect_rows(
            stock_themes(comments, watchlist, topics=8, per_stock=1),
            "stock",
            "top_words",
        )
    )
    assert all(
        set(top_words[ticker].split()[:4]) == set(themes[2][0])
        for ticker in tickers[2::3]
    )


def test_recovers_known_themes(spark):
    rng = random.Random(4)
    themes = [
        ["chips", "wafers", "fabs", "nodes"],
        ["barrels", "rigs", "wells", "crude"],
    ]
    tickers = [f"ST{n}" for n in range(16)]
    bodies = [
        f"the news about {ticker} is {' '.join(rng.sample(themes[n % 2], 2))}"
        for n, ticker in enumerate(tickers)
        for _ in range(25)
    ]
    comments = frame(
        spark,
        COMMENTS,
        [make_comment(n, body) for n, body in enumerate([*bodies, None])],
    )
    watchlist = frame(
        spark, WATCHLIST, [(ticker, "", n) for n, ticker in enumerate(tickers)]
    )

    top_themes = collect_rows(
        stock_themes(comments, watchlist, topics=2, per_stock=1),
        "stock",
        "topic_share",
        "top_words",
    )
    assert len(top_themes) == len(tickers)
    for stock, share, words in top_themes:
        assert share > 0.8 and set(words.split()[:4]) == set(
            themes[tickers.index(stock) % 2]
        )


def test_drops_company_names_used_as_common_words(spark, watchlist):
    templates = [
        "bought more {} shares today",
        "my calls on {} expire soon",
        "sold all {} before earnings",
    ]
    names = ["$AAPL", "$TSLA", "$INTC", "Apple", "apple", "Tesla's"]
    stock_texts = [
        template.format(name) for template in templates for name in names
    ] * 20
    fruit_texts = [
        "she baked an apple pie yesterday",
        "a ripe green apple fell down",
    ] * 40
    comments = frame(
        spark,
        COMMENTS,
        [make_comment(*entry) for entry in enumerate(stock_texts + fruit_texts)],
    )
    valid_mentions = drop_false_mentions(classify_mentions(comments, watchlist))
    assert_rows(
        valid_mentions.select("comment_id"), [(n,) for n in range(len(stock_texts))]
    )


def test_prefix_of_another_stock_term_is_false_mention(spark):
    watchlist = frame(
        spark, WATCHLIST, [("ACM", "Acme", 0), ("ACM-W", "Acme Foods", 1)]
    )
    bodies = [
        "$ACM-W",
        "acme foods",
        "https://news.example/acme-foods/",
        "$ACM-W or $ACM",
        "$ACM-related",
    ]
    comments = frame(
        spark, COMMENTS, [make_comment(*entry) for entry in enumerate(bodies)]
    )
    classified = classify_mentions(comments, watchlist).select(
        "comment_id", "stock", "mention_count", "false_count"
    )
    assert_rows(
        classified,
        [
            (0, "ACM", 1, 1),
            (1, "ACM", 1, 1),
            (2, "ACM", 1, 1),
            (3, "ACM", 2, 1),
            (4, "ACM", 1, 0),
        ],
    )

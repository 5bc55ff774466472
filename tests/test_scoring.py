"""Tests for sentiment scoring, using synthetic phrases and hand-calculated expected scores."""

from __future__ import annotations

from datetime import date, timedelta
from math import sqrt

import pytest

from tapetalk.operators.full_scoring import score_comments_fully
from tapetalk.operators.scoring import score_comments, with_score
from tapetalk.operators.sentiment import daily_sentiment
from tapetalk.schemas import COMMENTS, LEXICON
from tests.builders import NOON, make_comment, frame
from tests.compare import assert_rows, collect_rows

# Maps each phrase to its expected valence sum before normalisation.
SHARED_RULES = {
    "is good": 2.0,
    "is not good": 2.0 * -0.74,
    "not not good": 2.0 * -0.74 * -0.74,
    "not one two three good": 2.0,
    "is very bad": -2.5 - 0.293,
    "very one two good": 2.0 + 0.9 * 0.293,
    "is GREAT!!": 3.0 + 0.733 + 2 * 0.292,
    "ALL GREAT": 3.0,
    "(good),\u00a0bad\u2003love": 2.0 - 2.5 + 3.0,
    "was good but now terrible": 0.5 * 2.0 - 1.5 * 2.0,
    "good!!!!!!": 2.0 + 4 * 0.292,
    "bad?": -2.5,
    "bad???": -2.5 - 3 * 0.18,
    "bad????": -2.5 - 0.96,
    "good and terrible!": 0.0,
    "reports today!": 0.0,
    "padding " * 20_000 + "love": 3.0,
    "": 0.0,
    None: 0.0,
}
FURTHER_RULES = {
    "earnings :)": 2.0,
    "earnings 🚀": 1.0,
    "this is no good": 2.0 * -0.74,
    "the least good": 2.0 * -0.74,
    "at least good": 2.0,
    "it isn't good": 2.0 * -0.74,
    "never so good": (2.0 + 0.293) * 1.25,
    "without doubt good": 2.0,
    "it is VERY good": 2.0 + 0.293 + 0.733,
    "it is kind of good": 2.0 - 0.293,
    "this stock is the bomb": 3.0,
    "this stock is a bomb": -2.2,
}


def normalise_score(total: float) -> float:
    return round(total / sqrt(total * total + 15), 4)


def texts(spark, phrases):
    return frame(spark, "comment_id bigint, body string", list(enumerate(phrases)) * 3)


def assert_scores(scored, sums: dict):
    scores = dict(collect_rows(with_score(scored), "comment_id", "score"))
    assert dict(zip(sums, map(scores.get, range(len(sums))))) == {
        k: normalise_score(s) for k, s in sums.items()
    }


@pytest.mark.parametrize("scorer", [score_comments, score_comments_fully])
def test_both_scorers_apply_shared_rules(spark, lexicon, scorer):
    assert_scores(scorer(texts(spark, SHARED_RULES), lexicon), SHARED_RULES)


def test_full_scorer_applies_additional_rules(spark, lexicon):
    extended_lexicon = lexicon.union(
        frame(spark, LEXICON, [("rocket", "word", 1.0), ("bomb", "word", -2.2)])
    )
    assert_scores(
        score_comments_fully(texts(spark, FURTHER_RULES), extended_lexicon),
        FURTHER_RULES,
    )


def test_positive_neutral_and_negative_proportions(spark, lexicon):
    scored = score_comments_fully(
        texts(spark, ["good stock terrible day", "nothing here", None]), lexicon
    )
    expected = [(0.375, 0.25, 0.375), (0.0, 1.0, 0.0), (0.0, 0.0, 0.0)]
    assert_rows(scored.select("positive", "neutral", "negative"), expected)


def test_daily_sentiment_weights_by_mentions_and_counts_distinct_comments(
    spark, watchlist, lexicon
):
    midnight = NOON + timedelta(hours=12)
    comments = [
        make_comment(1, "AAPL AAPL apple good"),
        make_comment(2, "AAPL vs Tesla terrible"),
        make_comment(3, "love"),
        make_comment(4, "TSLA", midnight - timedelta(milliseconds=1)),
        make_comment(5, "apple good", midnight),
        make_comment(6, "apple good", is_placeholder=True),
        make_comment(7, "apple good", created_utc=None),
    ]
    good_score = normalise_score(2.0)
    expected = [
        ("AAPL", date(2024, 10, 1), (3 * good_score - good_score) / 4, 2, 4),
        ("TSLA", date(2024, 10, 1), -good_score / 2, 2, 2),
        ("AAPL", date(2024, 10, 2), good_score, 1, 1),
    ]
    assert_rows(
        daily_sentiment(frame(spark, COMMENTS, comments * 2), watchlist, lexicon),
        expected,
    )

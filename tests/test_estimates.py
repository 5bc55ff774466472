"""Test that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from string import punctuation

import pytest

from tapetalk.plans import forum, forum_sql, prices, prices_sql
from tests.compare import collect_rows


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles(
    result_df, exact: list[tuple], probabilities: list[float], rank_error: float
):
    groups = dict(exact)
    rows = collect_rows(result_df)
    assert {row[0] for row in rows} == set(groups)
    for key, count, *estimates in rows:
        values = sorted(groups[key])
        assert count == len(values) and estimates == sorted(estimates)
        tolerance = rank_error * count + 1
        for probability, estimate in zip(probabilities, estimates, strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_return_quantiles(spark, duck, folder):
    returns_sql = f"""
    SELECT date_trunc('month', trade_date)::DATE, list(daily_return) FROM ({prices_sql.DAILY_RETURNS}) GROUP BY 1
    """
    exact = duck(folder).sql(returns_sql).fetchall()
    assert_quantiles(
        prices.approx_return_quantiles(spark, folder),
        exact,
        [0.01, 0.05, 0.5, 0.95, 0.99],
        0.001,
    )


def test_sentiment_quantiles(spark, duck, folder):
    scores_sql = f"""
    SELECT stock, list(score)
    FROM ({forum_sql.COMMENT_MENTIONS}) JOIN ({forum_sql.COMMENT_SCORES}) USING (comment_id) GROUP BY 1
    """
    exact = duck(folder).sql(scores_sql).fetchall()
    assert_quantiles(
        forum.approx_sentiment_quantiles(spark, folder), exact, [0.1, 0.5, 0.9], 0.01
    )


def test_distinct_authors(spark, duck, folder):
    counts_sql = f"""
    SELECT stock, coalesce(month, 'ALL'), count(*), count(DISTINCT author_id)
    FROM (SELECT *, strftime(comment_date, '%Y-%m') AS month FROM ({forum_sql.COMMENT_MENTIONS}))
        JOIN (SELECT DISTINCT comment_id, author_id FROM forum_comments) USING (comment_id)
    WHERE month IS NOT NULL AND author_id IS NOT NULL GROUP BY stock, ROLLUP (month)
    """
    exact = {row[:2]: row[2:] for row in duck(folder).sql(counts_sql).fetchall()}
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(forum.approx_distinct_authors(spark, folder))
    }
    assert estimated.keys() == exact.keys()
    for key, (comment_count, author_count) in exact.items():
        assert estimated[key] == (
            comment_count,
            pytest.approx(author_count, rel=0.05, abs=2),
        )


def test_frequent_terms(spark, duck, folder):
    lexicon_tokens = {
        token for (token,) in duck(folder).sql("SELECT token FROM lexicon").fetchall()
    }
    comments_sql = f"SELECT comment_date, body FROM ({forum_sql.COMMENTS}) WHERE comment_date IS NOT NULL"
    exact = defaultdict(Counter)
    for day, body in duck(folder).sql(comments_sql).fetchall():
        terms = (word.strip(punctuation).lower() for word in (body or "").split())
        exact[day.replace(day=1)].update(
            term for term in terms if term and term not in lexicon_tokens
        )

    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(forum.approx_frequent_terms(spark, folder))
    }
    for (month, term), (estimate, total) in estimated.items():
        assert total == exact[month].total()
        assert exact[month][term] >= 0.001 * total >= abs(estimate - exact[month][term])
    for month, counts in exact.items():
        min_count = 0.002 * counts.total()
        assert all(
            (month, term) in estimated
            for term, count in counts.items()
            if count >= min_count
        )

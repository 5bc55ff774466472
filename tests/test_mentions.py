"""Test mention matching with broadcast and shuffled watchlists against known cases and a brute-force scan."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapetalk.operators.mentions import (
    find_mentions,
    with_matches,
    with_canonical_tickers,
)
from tapetalk.schemas import WATCHLIST
from tests import awkward_tables
from tests.builders import frame
from tests.compare import assert_rows
from tests.sessions import LARGE_INPUT_SETTINGS, session_with

TEXTS_SCHEMA = "comment_id bigint, body string"

# Synthetic comment bodies mapped to the expected (symbol_count, name_count) for each mentioned stock.
CASES = {
    "AAPL AAPL apple": {"AAPL": (2, 1)},
    "$TSLA and Tesla's": {"TSLA": (1, 1)},
    "BRK-B berkshire hathaway": {"BRK-B": (1, 1)},
    "got some intel": {"INTC": (0, 1)},
    "https://apple.example/x vs\nTSLA": {"AAPL": (0, 1), "TSLA": (1, 0)},
    "🚀AAPL🚀": {"AAPL": (1, 0)},
    "padding " * 20_000 + "INTC": {"INTC": (1, 0)},
    "aapl BRK.B": {},
    "pineapple intelligence AAPL_x AAPL² éAAPL 𝒜AAPL": {},
    "Berkshire  Hathaway": {},
    "": {},
    None: {},
}


@pytest.fixture(scope="module", params=["broadcast", "shuffled"])
def session(request, spark):
    return session_with(
        spark, LARGE_INPUT_SETTINGS if request.param == "shuffled" else {}
    )


def scan(text: str, terms: list[tuple[str, str]]) -> list[str]:
    """Return the ticker for each whole-word match, trying the terms in order at each position."""

    def is_word_char(pos: int) -> bool:
        return 0 <= pos < len(text) and (text[pos].isalnum() or text[pos] == "_")

    matches, pos = [], 0
    while pos < len(text):
        for term, ticker in terms:
            if (
                term
                and text.startswith(term, pos)
                and not (is_word_char(pos - 1) or is_word_char(pos + len(term)))
            ):
                matches.append(ticker)
                pos += len(term)
                break
        else:
            pos += 1
    return matches


def test_mention_counts_match_known_cases(session, watchlist):
    comments_df = frame(session, TEXTS_SCHEMA, list(enumerate(CASES)) * 2)
    mentions_df = find_mentions(comments_df, watchlist).select(
        "comment_id", "stock", "symbol_count", "name_count"
    )
    expected = [
        (n, stock, *counts)
        for n, stocks in enumerate(CASES.values())
        for stock, counts in stocks.items()
    ]
    assert_rows(mentions_df, expected)


def test_watchlist_order_takes_precedence_over_match_length(session):
    entries = [
        ("AB", "Big", 0),
        ("AB-C", "Big Co", 1),
        ("XY-Z", "Wee Co", 2),
        ("XY", "WEE CO", 3),
    ]
    comments_df = frame(session, TEXTS_SCHEMA, [(1, "AB-C XY-Z big co, wee co")])
    matched_df = with_matches(comments_df, frame(session, WATCHLIST, entries))
    assert_rows(
        matched_df.select("by_symbol", "by_name"), [(["AB", "XY-Z"], ["AB", "XY-Z"])]
    )


def test_duplicate_company_name_resolves_to_first_listed_ticker(spark):
    watchlist_df = frame(
        spark, WATCHLIST, [("C", "ÉCLAIR", 9), ("B", "Éclair", 3), ("A", "Éclair ", 5)]
    )
    assert_rows(
        with_canonical_tickers(watchlist_df).select("ticker", "name_owner"),
        [("C", "B"), ("B", "B"), ("A", "A")],
    )


def test_case_insensitive_matching_handles_unicode_special_casing(session):
    watchlist_df = frame(session, WATCHLIST, [("A", "Οδός", 0), ("B", "İzmir", 1)])
    comments_df = frame(
        session, TEXTS_SCHEMA, [(1, "ΟΔΌΣ οδός ΟΔΌΣ's IZMIR İZMİR İİzmir")]
    )
    assert_rows(
        with_matches(comments_df, watchlist_df).select("by_name"),
        [(["A", "A", "A", "B", "B"],)],
    )


def test_large_watchlist_preserves_match_precedence(spark):
    rng = random.Random(1)
    tickers = list(
        dict.fromkeys(
            "".join(rng.choices("AB-", k=rng.randint(2, 7))) for _ in range(900)
        )
    )
    bodies = ["".join(rng.choices("AB- ", k=40)) for _ in range(200)]
    watchlist_df = frame(
        spark, WATCHLIST, [(ticker, "", pos) for pos, ticker in enumerate(tickers)]
    )
    expected = [
        (n, scan(body, list(zip(tickers, tickers)))) for n, body in enumerate(bodies)
    ]
    matched_df = with_matches(
        frame(spark, TEXTS_SCHEMA, list(enumerate(bodies))), watchlist_df
    )
    assert_rows(
        matched_df.select("comment_id", "by_symbol"),
        [row for row in expected if row[1]],
    )


_TEXT_FRAGMENTS = st.sampled_from(
    [*awkward_tables.PHRASES, *awkward_tables.SEPARATORS * 4, "-", "_", "(flat)"]
)


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(_TEXT_FRAGMENTS, max_size=12).map("".join), min_size=60, max_size=60
    )
)
def test_matches_equal_brute_force_scan(session, bodies):
    entries = awkward_tables.WATCHLIST
    symbols = [(ticker, ticker) for ticker, _ in entries]
    names = [(company.lower(), ticker) for ticker, company in entries]
    expected = [
        (n, scan(body, symbols), scan(body.lower(), names))
        for n, body in enumerate(bodies)
    ]

    watchlist_df = frame(
        session, WATCHLIST, [(*entry, pos) for pos, entry in enumerate(entries)]
    )
    matched_df = with_matches(
        frame(session, TEXTS_SCHEMA, list(enumerate(bodies))), watchlist_df
    )
    assert_rows(matched_df, [row for row in expected if row[1] or row[2]])

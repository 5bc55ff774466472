"""Tests for message encoding and decoding. Messages are synthetic, and most are intentionally malformed."""

from __future__ import annotations

import json
from datetime import date
from itertools import product
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapetalk.functions.times import parse_date_lenient, parse_date_strict
from tapetalk.operators import messages
from tapetalk.operators.quotes import QUOTE_KEY, QUOTE_VALUE_COLUMNS, QUOTE_SCHEMA
from tapetalk.schemas import MESSAGES
from tests.builders import frame, make_message, quote
from tests.compare import assert_rows, collect_rows

NULL_ROW = (None,) * 5

QUOTE_CASES = {
    b'{"Ticker":"A","Current Price":226.21,"Change":0,"Date":"x"}': (
        "A",
        226.2100067138672,
        0.0,
        None,
        "x",
    ),
    b'{"Current Price":NaN,"Change":"NaN","Change (%)":"Infinity"}': (
        None,
        nan,
        nan,
        inf,
        None,
    ),
    b'{"Current Price":"1.5","Change":[1],"Change (%)":2,"Ticker":"A"}': (
        "A",
        None,
        None,
        2.0,
        None,
    ),
    b'{"Ticker":"A","Ticker":" b "}': (" b ", None, None, None, None),
    b'{"Ticker":7,"Date":true}': ("7", None, None, None, "true"),
    b'{"Ticker":"A\xff"}': ("A\ufffd", None, None, None, None),
    b'{"Current Price":41.5,"Current Price":"x","Change":1,"Change":null}': (
        None,
        41.5,
        None,
        None,
        None,
    ),
    b'{"Current Price":"+INF","Change":"-INF","Change (%)":"-Infinity"}': (
        None,
        None,
        None,
        -inf,
        None,
    ),
    b'{"Ticker":"+INF","Change":2,"\\u0043hange":"\\u002bInfinity"}': (
        "+INF",
        None,
        2.0,
        None,
        None,
    ),
    b'{"x":%s,"Ticker":"A","Change":1.5%s}'
    % (b"7" * 1200, b"0" * 1200): ("A", None, 1.5, None, None),
    b'{"Ticker":1.50,"Date":{"Date":1}}': ("1.50", None, None, None, '{"Date":1}'),
    b'{"Ticker":"A","Change":+INF}': NULL_ROW,
    b'{"Ticker":01}': NULL_ROW,
    b'{"Ticker":"A","Date":"x\\ }': NULL_ROW,
    b'{"Ticker":"A","Date":"x\n}': NULL_ROW,
    b'{"Ticker":"A"},"x":1': NULL_ROW,
    b'{"Ticker":"A"}}]} junk': NULL_ROW,
    b'{"Ticker":"A"},"inner":{"Ticker":"B"}': NULL_ROW,
    b'{"Ticker":"A"},{"Ticker":"B"}': NULL_ROW,
    b'{"Ticker":"A"},{"_seal":"0"}] junk': NULL_ROW,
    b'{"ticker":"A","x":1}': NULL_ROW,
    b'{"Ticker":"A"} junk': NULL_ROW,
    b'{"Ticker":"A"}}': NULL_ROW,
    b'{"Ticker":"A","Change":': NULL_ROW,
    b"{'Ticker':'A'}": NULL_ROW,
    b'[{"Ticker":"A"}]': NULL_ROW,
    b"junk": NULL_ROW,
    b"": NULL_ROW,
    None: NULL_ROW,
}


def topic(spark, values):
    return frame(
        spark,
        MESSAGES,
        [make_message(offset, value) for offset, value in enumerate(values)],
    )


def test_decode_quotes_returns_one_row_per_message(spark):
    decoded = messages.decode_quotes(topic(spark, QUOTE_CASES)).select(
        "msg_offset", *messages.QUOTE_COLUMNS
    )
    assert_rows(
        decoded,
        [(offset, *fields) for offset, fields in enumerate(QUOTE_CASES.values())],
        tolerance=0,
    )


@pytest.mark.parametrize("extra", [None, "+INF"], ids=["read once", "respelt"])
def test_malformed_json_decodes_to_all_nulls(spark, extra):
    valid_json = json.dumps({"extra": [1, {"a": extra}]} | quote())
    malformed = []
    for index, replacement in product(range(len(valid_json)), ["", *'{}[]",:\\x']):
        text = valid_json[:index] + replacement + valid_json[index + 1 :]
        try:
            json.loads(text)
        except ValueError:
            malformed.append(text.encode())
    decoded = messages.decode_quotes(topic(spark, malformed))
    assert_rows(decoded.select(*messages.QUOTE_COLUMNS), [NULL_ROW] * len(malformed))


def test_comment_count_must_be_int32(spark):
    counts = {-3: -3, 2**31 - 1: 2**31 - 1, 2**31: None, 2.5: None, "3": None}
    decoded = messages.decode_sentiment(
        topic(spark, [{"comment_count": n, "stock": "A"} for n in counts])
    )
    assert_rows(
        decoded.select("stock", "comment_count"),
        [("A", count) for count in counts.values()],
    )


def test_lenient_and_strict_date_parsing(spark):
    march = date(2024, 3, 1)
    expected = [
        ("2024-03-01", march, march),
        *(
            (text, march, None)
            for text in (" 2024-3-1 ", "2024-03", "2024-03-01T23:30", "2024-03-01\n")
        ),
        *(
            (text, None, None)
            for text in ("2024-02-30", "17/10/2024", "20240301", "0000-01-01", "", None)
        ),
        *(
            (text, None, None)
            for text in ("2024-10-01 junk", "2024-10-01Tea", "2024-10-01 12:00 junk")
        ),
    ]
    texts = frame(spark, "text string", [row[:1] for row in expected])
    assert_rows(
        texts.select("text", parse_date_lenient("text"), parse_date_strict("text")),
        expected,
    )


def test_rejected_message_has_first_error_and_raw_payload(spark):
    invalid_payloads = {
        "empty": b"",
        "no_fields": b"\xff\xfe",
        "ticker_too_long": json.dumps(quote("ELEVENCHARS", price=None)).encode(),
        "bad_price": json.dumps(quote(price=nan, day="never")).encode(),
        "bad_date": json.dumps(quote(day="2024-02-30")).encode(),
    }
    decoded = messages.decode_quotes(
        topic(spark, [*invalid_payloads.values(), quote(None), quote("🚀" * 10)])
    )
    rejected = messages.filter_rejected(decoded, messages.quote_constraint_error())
    assert_rows(rejected.select("reason", "msg_value"), list(invalid_payloads.items()))


def test_sentiment_is_encoded_as_json_keyed_by_stock(spark):
    schema = "stock string, comment_date date, average_sentiment double, comment_count bigint"
    [(key, value)] = collect_rows(
        messages.encode_sentiment(
            frame(spark, schema, [("Ø", date(2024, 3, 1), 0.5, 2)])
        )
    )
    assert key.decode() == "Ø"
    assert json.loads(value) == {
        "stock": "Ø",
        "date": "2024-03-01",
        "average_sentiment": 0.5,
        "comment_count": 2,
    }


_QUOTES = st.tuples(st.text(), st.dates(), st.floats(), st.floats(), st.floats())


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(_QUOTES, min_size=30, max_size=30))
def test_quote_encoding_round_trips(spark, quotes):
    decoded = messages.decode_quotes(
        messages.encode_quotes(frame(spark, QUOTE_SCHEMA, quotes)), "double"
    )
    assert_rows(
        decoded.select("msg_key", *QUOTE_KEY, *QUOTE_VALUE_COLUMNS),
        [(None, *q) for q in quotes],
        tolerance=0,
    )

"""Test ingestion of nested crawls, reply trees and price downloads. All comments and prices are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from math import nan

import pandas as pd
import pytest
from pyspark.errors import PythonException

from tapetalk import schemas
from tapetalk.jobs.ingest import ingest_crawl, ingest_frames
from tapetalk.operators.bars import daily_closes
from tapetalk.plans.forum import thread_flatten
from tapetalk.sources.crawls import read_crawl
from tapetalk.sources.frames import FIELDS, read_frames
from tests.builders import NOON, frame
from tests.compare import assert_rows

DAYS = pd.DatetimeIndex(["2024-10-01", "2024-10-02"], name="Date")


def make_price_download(*closes: float) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "Volume": [1200, nan],
            "Adj Close": 9.0,
            "Close": closes,
            "Open": [0.0, float("inf")],
        },
        DAYS,
    )


def test_flattens_reply_trees_to_max_depth_across_files(spark, tmp_path):
    for levels in (2, 8):
        replies = None
        for depth in reversed(range(levels)):
            replies = [{"comment_id": depth, "replies": replies}]
        thread_df = frame(spark, schemas.threads(levels), [(levels, NOON, replies)])
        thread_df.write.mode("append").parquet(f"{tmp_path}/forum_threads.parquet")
    expected = [
        (levels, depth, depth - 1 if depth else None)
        for levels in (2, 8)
        for depth in range(levels)
    ]
    assert_rows(
        thread_flatten(spark, str(tmp_path)).select("post_id", "depth", "parent_id"),
        expected,
    )


def test_ingests_crawl_nested_beyond_recursion_limit(spark, tmp_path):
    depth = 30_000
    nested_json = '{"replies":[' * depth + "".join(
        f'],"comment_id":{n}}}' for n in reversed(range(depth))
    )
    body = ' "]},{ \\ \n😀 '
    placeholder = {
        "comment_id": 1,
        "is_placeholder": True,
        "replies": [{"comment_id": 2, "body": body, "created_utc": nan}],
    }
    leaf = {"comment_id": 3, "body": "", "replies": None, "x": {"replies": [{}]}}
    tree = {"replies": [None, placeholder, leaf], "post_id": 8}
    (tmp_path / "crawl.json").write_text(
        f'{{"post_id":7,"replies":[{nested_json}]}}\n\n{json.dumps(tree)}\n'
    )

    expected = [(n, 7, n - 1 if n else None, n, None, None) for n in range(depth)]
    expected += [(2, 8, 1, 1, nan, body), (3, 8, None, 0, None, "")]
    assert_rows(
        ingest_crawl(spark, f"{tmp_path}/crawl.json", f"{tmp_path}/flat"), expected
    )


@pytest.mark.parametrize(
    "line",
    ['{"replies":[{"comment_id":1', '{"replies":[1]}', '{"replies":[]} more', "[]"],
)
def test_malformed_crawl_raises_decode_error(spark, tmp_path, line):
    (tmp_path / "crawl.json").write_text(line)
    with pytest.raises(PythonException, match="JSONDecodeError"):
        read_crawl(spark, str(tmp_path)).collect()


def test_later_download_restates_daily_close(spark, tmp_path):
    for close in (1.0, 2.0):
        make_price_download(close, 5.0).to_csv(tmp_path / "frame.csv")
        bars_df = ingest_frames(
            spark, f"{tmp_path}/frame.csv", f"{tmp_path}/bars", ticker="A"
        )
    assert_rows(
        daily_closes(bars_df),
        [("A", date(2024, 10, 1), 2.0), ("A", date(2024, 10, 2), 5.0)],
    )

    parsed_df = read_frames(spark, f"{tmp_path}/frame.csv", "A").select(
        "ts", *FIELDS.values()
    )
    first_day = datetime(2024, 10, 1)
    second_day = datetime(2024, 10, 2)
    assert_rows(
        parsed_df,
        [
            (first_day, 0.0, None, None, 2.0, 1200),
            (second_day, None, None, None, 5.0, None),
        ],
    )
    with pytest.raises(PythonException, match="names a ticker"):
        read_frames(spark, f"{tmp_path}/frame.csv").collect()

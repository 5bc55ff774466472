"""Test comment edits and deletions. All comments are synthetic."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tapetalk.jobs.comment_upkeep import CommentStore, SentimentHistory
from tapetalk.schemas import COMMENT_EDITS, COMMENTS
from tests.builders import NOON, make_comment, edit, frame
from tests.compare import assert_rows
from tests.sessions import count_input_rows

EARLIER_EDITS = [
    edit(1, 1),
    edit(2, 1, "changed"),
    edit(3, 0, "no later than the comment"),
    edit(99, 1, "unknown"),
]
LATER_EDITS = [edit(1, 2, "restored"), edit(2, 2), edit(4, 2, "a stub")]


def read_new_files(spark, table, previous_files: list[str]):
    assert set(previous_files) <= set(table.read().inputFiles())
    return spark.read.parquet(*set(table.read().inputFiles()) - set(previous_files))


@pytest.mark.parametrize(
    "crawls",
    [
        (EARLIER_EDITS, LATER_EDITS, LATER_EDITS),
        (LATER_EDITS, EARLIER_EDITS),
        (EARLIER_EDITS + LATER_EDITS,),
    ],
)
def test_merge_edits_is_idempotent_and_order_independent(spark, tmp_path, crawls):
    store = CommentStore(spark, str(tmp_path))
    comments_df = frame(
        spark,
        COMMENTS,
        [make_comment(n, "first", is_placeholder=n == 4) for n in (1, 1, 2, 3, 4)],
    )
    for edits in crawls:
        store.add(comments_df)
        store.merge_edits(frame(spark, COMMENT_EDITS, edits))
    assert_rows(
        store.read(),
        [
            (1, 1, "restored", True, NOON + timedelta(days=2)),
            (3, 1, "first", False, NOON),
        ],
    )


def test_refresh_inserts_updates_and_deletes_only_affected_rows(
    spark, tmp_path, watchlist, lexicon
):
    history = SentimentHistory(spark, str(tmp_path), watchlist, lexicon)

    def refresh(load_id, comments, edits):
        history.refresh(
            frame(spark, COMMENTS, comments),
            frame(spark, COMMENT_EDITS, edits),
            load_id,
        )
        return history.read().select("stock", "average_sentiment", "comment_count")

    next_day_comment = make_comment(3, "INTC", NOON + timedelta(days=1))
    early_edit = edit(4, 1, "BRK-B")
    initial_df = refresh(
        0,
        [make_comment(1, "AAPL good"), make_comment(2, "TSLA"), next_day_comment],
        [early_edit],
    )
    assert_rows(initial_df, [("AAPL", 0.4588, 1), ("TSLA", 0.0, 1), ("INTC", 0.0, 1)])
    previous_files = history.days.read().inputFiles()

    for load_id in (1, 1, 2):
        refreshed_df = refresh(
            load_id,
            [make_comment(4, "TSLA love"), next_day_comment],
            [edit(1, 3, "AAPL terrible"), edit(2, 3)],
        )
        assert_rows(
            refreshed_df, [("AAPL", -0.4588, 1), ("BRK-B", 0.0, 1), ("INTC", 0.0, 1)]
        )
    assert_rows(
        read_new_files(spark, history.days, previous_files).select("stock"),
        [("AAPL",), ("TSLA",), ("BRK-B",)],
    )


def test_small_update_avoids_full_scan_and_rewrite(spark, tmp_path, watchlist, lexicon):
    store = CommentStore(spark, f"{tmp_path}/a")
    history = SentimentHistory(spark, f"{tmp_path}/b", watchlist, lexicon)
    for load_id, ids in enumerate((range(100), range(100, 5_000))):
        comments_df = frame(spark, COMMENTS, [make_comment(n, "AAPL") for n in ids])
        store.add(comments_df)
        history.refresh(comments_df, frame(spark, COMMENT_EDITS, []), load_id)
    comment_files = store.comments.read().inputFiles()
    ledger_files = history.ledger.read().inputFiles()

    edits_df = frame(spark, COMMENT_EDITS, [edit(7, 1, "TSLA"), edit(9, 1)])
    assert 0 < count_input_rows(spark, lambda: store.merge_edits(edits_df)) < 500
    assert (
        0
        < count_input_rows(
            spark, lambda: history.refresh(frame(spark, COMMENTS, []), edits_df, 2)
        )
        < 500
    )
    assert store.comments.read().inputFiles() == comment_files
    assert (
        store.edits.read().count()
        == read_new_files(spark, history.ledger, ledger_files).count()
        == 2
    )

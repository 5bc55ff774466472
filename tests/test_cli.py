"""Test the CLI commands as a scheduler would invoke them."""

from __future__ import annotations

import shlex
from uuid import uuid4

import pytest

from tapetalk import cli
from tapetalk.plans import forum_sql, prices_sql
from tapetalk.plans.catalog import all_queries
from tapetalk.sources.topics import FolderTopic
from tapetalk.stores.relational import Database
from tests.compare import assert_matches_sql, collect_rows


@pytest.fixture
def run(spark, monkeypatch, tmp_path, awkward_folder):
    """Return a CLI runner that expands ``~`` to a temp directory and ``TABLES`` to the input tables directory."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda line: cli.main(
        shlex.split(line.replace("~", str(tmp_path)).replace("TABLES", awkward_folder))
    )


def test_list_shows_every_query_with_description(run, capsys):
    run("list")
    output = capsys.readouterr().out
    assert all(f"{name}\n    " in output for name in all_queries())


def test_quote_pipeline_writes_to_all_stores(run, spark, tmp_path, capsys):
    (tmp_path / "stocks.json").write_text('{"ABC": "Alpha", "LONGTICKER.XQ": "Beta"}')
    jdbc_args = f"--jdbc-url {Database.embedded(spark, uuid4().hex).url} --table quotes"
    run(
        "publish-quotes --tables TABLES --watchlist ~/stocks.json --months 2024-10 2024-10 --topic ~/topic"
    )
    run(
        f"consume-quotes --topic ~/topic --checkpoint ~/progress --lake ~/lake --rejects ~/rejects {jdbc_args}"
    )
    run(f"reconcile-quotes --dataset ~/lake {jdbc_args} --output ~/refused")
    run(
        "update-view --view latest-quotes --store ~/view --inputs ~/topic --output ~/latest"
    )
    run("compact-quotes --dataset ~/lake --target ~/compacted")
    run("inspect-quotes --dataset ~/compacted --month 2024-10")

    lake_df, latest_df, compacted_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("lake", "latest", "compacted", "refused")
    )
    assert lake_df.count() / 2 == latest_df.count() == compacted_df.count() > 0
    assert set(collect_rows(rejected_df, "ticker", "lake_rows", "table_rows")) == {
        ("LONGTICKER.XQ", 2, 0)
    }
    assert "Change (%)" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        "price-chain --frames --months 2024-08",
        "sentiment-chain --as-of 2024-11-15 --full-rules --lexicon ~/words.txt",
    ],
)
def test_chain_command_stores_all_published_messages(run, spark, tmp_path, command):
    (tmp_path / "words.txt").write_text("moon\t3.0\n")
    run(
        f"{command} --tables TABLES --topic ~/topic --checkpoint ~/progress --lake ~/lake"
    )
    published_df = FolderTopic(f"{tmp_path}/topic").retained(spark)
    assert spark.read.parquet(f"{tmp_path}/lake").count() == published_df.count() > 0


def test_ingests_downloads_and_crawls_into_tables(run, spark, tmp_path, capsys):
    # The prices and the comment are synthetic.
    (tmp_path / "frame.csv").write_text(
        "Date,Close\n2024-10-01,2.0\n2024-10-02,3.0\n2024-10-03,3.3\n"
    )
    (tmp_path / "stocks.json").write_text('{"ABC": "Alpha"}')
    (tmp_path / "crawl.json").write_text(
        '{"post_id": 1, "replies": [{"comment_id": 2, "body": "hello"}]}'
    )
    run("ingest-crawl --source ~/crawl.json --target ~/comments")
    run("ingest-frames --source ~/frame.csv --ticker ABC --bars ~/price_bars.parquet")
    run(
        "publish-quotes --tables ~ --watchlist ~/stocks.json --months 2024-10 --topic ~/topic"
    )
    run("republish --source ~/topic --topic ~/moved --partitions 1")
    run(
        "update-view --view price-alerts --store ~/v --inputs ~/price_bars.parquet --view-option move=0.2 --output ~/a"
    )
    run("list-unused --store ~/v")

    assert collect_rows(spark.read.parquet(f"{tmp_path}/comments"), "body") == [
        ("hello",)
    ]
    assert (
        collect_rows(FolderTopic(f"{tmp_path}/moved").retained(spark), "msg_partition")
        == [(0,)] * 3
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/a"), "close_price") == [(3.0,)]
    assert capsys.readouterr().out == ""


def test_backfilled_month_needs_no_corrections(run, spark, tmp_path):
    run("backfill-quotes --tables TABLES --dataset ~/quotes --month 2024-09")
    run("restate-quotes --tables TABLES --dataset ~/quotes --output ~/corrections")
    corrections_df = spark.read.parquet(f"{tmp_path}/corrections").selectExpr(
        "month(quote_date)", "action"
    )
    assert set(collect_rows(corrections_df)) == {
        (8, "insert"),
        (10, "insert"),
        (11, "insert"),
    }


@pytest.mark.parametrize(
    "command, sql",
    [
        ("query --name weekly_candles", prices_sql.WEEKLY_CANDLES),
        ("merge-comments --store ~/store", forum_sql.COMMENT_EDIT_MERGE),
        (
            "refresh-sentiment --store ~/store --load 1",
            forum_sql.SENTIMENT_INCREMENTAL_REFRESH,
        ),
    ],
    ids=["query", "merge-comments", "refresh-sentiment"],
)
def test_command_output_matches_reference_sql(
    run, spark, tmp_path, duck, awkward_folder, command, sql
):
    run(f"{command} --tables TABLES --output ~/result")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), duck(awkward_folder), sql
    )


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("query --name nothing --tables TABLES", "no query"),
        (
            "publish-quotes --tables TABLES --watchlist ~/absent.json --months 2024-10 --topic ~/t",
            "no entries",
        ),
        (
            "consume-sentiment --topic ~/topic --checkpoint ~/progress --table talk",
            "go together",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, command, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run(command)

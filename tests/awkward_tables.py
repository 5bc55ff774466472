"""Generate a small test version of every table, covering the edge cases that its schema allows.

All names, prices, comments and messages are synthetic, and the malformed values are intentional.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TIME = pa.timestamp("us")
START = datetime(2024, 8, 26)

WATCHLIST = [
    ("ABC-B", "Alpha Beta Corp"),
    ("ABC", "Alpha"),
    ("ABC-W", "Alpha Works"),
    ("ABC-A", "ALPHA BETA CORP"),
    ("ECHO", "Echo"),
    ("NOIR", "Café Noir"),
    ("D.X", "Dee & Ex Inc."),
    ("LONGTICKER.XQ", "Beta Corp"),
    ("FLAT", "(Flat)"),
    ("NONE", ""),
    ("ΩM", "Ørsted"),
]
LEXICON = [
    ("good", "word", 2.0),
    ("great", "word", 3.0),
    ("bad", "word", -2.0),
    ("awful", "word", -3.1),
    ("meh", "word", 0.0),
    ("génial", "word", 1.5),
    ("but", "word", 0.2),
    ("broken", "word", nan),
    ("very", "degree", 0.293),
    ("barely", "degree", -0.293),
    ("infinitely", "degree", inf),
    ("not", "negation", 0.0),
    ("isn't", "negation", 0.0),
    ("odd", "other", 1.0),
]
PHRASES = [
    *"ABC ABC-B ABC-W ABC-A $ABC $ABC-B abc xABC ABC_ ABC² éABC 𝒜ABC 🚀ABC ABC's ECHO echo NOIR D.X DxX".split(),
    *"LONGTICKER.XQ FLAT (flat) x(flat) NONE ΩM ØRSTED $NEW $NEW $TOOLONGSYMBOL a$NEW $$OLD $new $D".split(),
    *"good GOOD great bad BAD! awful meh GÉNIAL but BUT broken very barely infinitely not isn't".split(),
    *"good bad very not odd moon moon rekt the a ... ?? ! (good), -- 株価".split(),
    *[
        "alpha beta corp",
        "Alpha Works",
        "alpha  beta corp",
        "CAFÉ NOIR",
        "dee & ex inc.",
        "beta corp",
    ],
]
SEPARATORS = [" "] * 8 + ["\n", " ", " ", "\t", "/", ", "]
INVALID_TIMES = [None, nan, inf, -inf, 1e18]
INVALID_PRICES = [None, nan, inf, -inf, 0.0, -3.0]
MALFORMED_MESSAGES = [
    None,
    b"",
    b"junk",
    b"\xff\xfe",
    b"{}",
    b"[1]",
    b"null",
    b'{"Ticker": "AB',
    b"{'stock': 'A'}",
]


def to_epoch_seconds(timestamp: datetime) -> float:
    return timestamp.replace(tzinfo=timezone.utc).timestamp()


def _build_table(rows: list[tuple], **columns: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns.items())
    )


class _TableGenerator:
    def __init__(self):
        self.random = random.Random(7)

    def sometimes(self, value, edge_cases, probability=0.05):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else value
        )

    def with_copies(self, rows: list) -> list:
        """Return the rows shuffled, with some duplicated once and one duplicated many times."""
        rows = (
            rows
            + self.random.sample(rows, len(rows) // 10)
            + [rows[len(rows) // 2]] * (len(rows) // 3)
        )
        self.random.shuffle(rows)
        return rows

    def delay(self) -> timedelta:
        return timedelta(
            seconds=self.sometimes(
                self.random.randrange(9000), [86_400, 86_401, 600_000], 0.1
            )
        )

    def text(self) -> str | None:
        phrases = self.random.choices(PHRASES, k=self.random.randrange(1, 14))
        body = "".join(phrase + self.random.choice(SEPARATORS) for phrase in phrases)
        return self.sometimes(body, [None, "", "[deleted]", "!!!", "NOT GOOD ABC"])

    def bars(self) -> pa.Table:
        market_returns = [self.random.gauss(0, 0.03) for _ in range(85)]
        rows = []
        for ticker in [
            "ABC",
            "ABC-B",
            "ECHO",
            "NOIR",
            "D.X",
            "LONGTICKER.XQ",
            "FLAT",
            "abc",
            " ABC",
            "",
        ]:
            price, tracks_market = 50.0, ticker.startswith(("ABC", "E"))
            for offset, market_return in enumerate(market_returns):
                day = START + timedelta(days=offset)
                if (
                    day.weekday() > 4
                    or self.random.random() < 0.1
                    or (ticker == "D.X" and 30 < offset < 45)
                ):
                    continue
                if ticker != "FLAT":
                    price *= (
                        1
                        + market_return * tracks_market
                        + self.random.gauss(0, 0.015 if tracks_market else 0.04)
                    )
                for _ in range(6 if ticker == "ABC" else self.random.randrange(1, 3)):
                    ts = day + timedelta(
                        seconds=self.random.choice(
                            [0, 36_000, 36_000.5, 72_000, 86_399.999999]
                        )
                    )
                    close = (
                        price
                        if ticker == "FLAT"
                        else round(price * self.random.uniform(0.99, 1.01), 3)
                    )
                    prices = [
                        self.sometimes(v, INVALID_PRICES)
                        for v in (price, price + 1, price - 1, close)
                    ]
                    volume = self.sometimes(100, [None, 0], 0.3)
                    rows.append(
                        (
                            len(rows) * 7 % 10_007,
                            ticker,
                            ts,
                            *prices,
                            volume,
                            ts + self.delay(),
                        )
                    )
        price_columns = dict.fromkeys(
            ["open_price", "high_price", "low_price", "close_price"], pa.float64()
        )
        columns = {
            "seq": pa.int64(),
            "ticker": pa.string(),
            "ts": TIME,
            **price_columns,
        }
        return _build_table(
            self.with_copies(rows), **columns, volume=pa.int64(), fetched_at=TIME
        )

    def wide_bars(self) -> pa.Table:
        rows = [
            (
                n,
                START + timedelta(days=n // 2),
                *(self.sometimes(n + 0.5, INVALID_PRICES, 0.4) for _ in range(2)),
            )
            for n in range(30)
        ]
        close_columns = {"close_abc": pa.float64(), "close_abc_b": pa.float64()}
        return _build_table(
            self.with_copies(rows), frame_id=pa.int64(), ts=TIME, **close_columns
        )

    def forum(self) -> dict[str, pa.Table]:
        post_times = {
            post_id: START + timedelta(days=2 * post_id + 1) for post_id in range(41)
        }
        posts = []
        for post_id, created in list(post_times.items())[:-1]:
            for crawl in range(self.random.randrange(1, 3)):
                forum = self.sometimes("stocks", ["Stocks", "ALL", "other"], 0.3)
                created_utc = self.sometimes(
                    to_epoch_seconds(created),
                    [nan, inf, to_epoch_seconds(created) + 60],
                )
                fetched = created + self.delay() + timedelta(days=crawl * 9)
                posts.append(
                    (
                        post_id,
                        forum,
                        created_utc,
                        1,
                        "ABC good",
                        self.sometimes(crawl, [None], 0.2),
                        fetched,
                    )
                )

        comments = []
        parents_by_post = {post_id: [None] for post_id in post_times}
        for comment_id in range(900):
            post_id = (
                30 if comment_id % 3 == 0 else self.random.choice(list(post_times))
            )
            seconds = self.random.choice(
                [0, 1800, 3599, 3600, 5401, self.random.randrange(400_000)]
            )
            created = post_times[post_id] + timedelta(seconds=seconds)
            parent_id = (
                parents_by_post[post_id][-1]
                if comment_id % 15
                else self.random.choice(parents_by_post[post_id])
            )
            parent_id = self.sometimes(
                parent_id, [None, comment_id, comment_id + 3, 1, 10**9], 0.03
            )
            created_utc = self.sometimes(
                to_epoch_seconds(created) + self.random.choice([0, 0.75]),
                INVALID_TIMES + [to_epoch_seconds(created) + 1e5],
            )
            author_id = self.sometimes(self.random.randrange(12), [None, 0, 0], 0.3)
            votes = self.sometimes(self.random.randrange(-3, 9), [None, 2**31 - 1], 0.1)
            is_placeholder = self.random.random() < 0.02
            comments.append(
                (
                    comment_id,
                    post_id,
                    parent_id,
                    author_id,
                    created_utc,
                    self.text(),
                    is_placeholder,
                    votes,
                    created + self.delay(),
                )
            )
            parents_by_post[post_id].append(comment_id)

        edits = {
            (
                comment_id,
                comments[comment_id % 900][-1]
                + timedelta(days=self.random.choice([-20, 0, 1, 15, 40])),
            )
            for comment_id in self.random.choices([*range(0, 900, 9), 5000], k=160)
        }
        edits = [
            (*edit, self.random.random() < 0.3, self.text()) for edit in sorted(edits)
        ]
        stances = ["bullish", "bearish", "neutral", "Bullish"]
        labels = [
            (comment_id, self.random.choice(stances))
            for comment_id in range(0, 1000, 2)
        ]

        id_columns = {
            "comment_id": pa.int64(),
            "post_id": pa.int64(),
            "parent_id": pa.int64(),
        }
        return {
            "forum_posts": _build_table(
                self.with_copies(posts),
                post_id=pa.int64(),
                forum=pa.string(),
                created_utc=pa.float64(),
                author_id=pa.int64(),
                title=pa.string(),
                upvotes=pa.int32(),
                fetched_at=TIME,
            ),
            "forum_comments": _build_table(
                self.with_copies(comments),
                **id_columns,
                author_id=pa.int64(),
                created_utc=pa.float64(),
                body=pa.string(),
                is_placeholder=pa.bool_(),
                upvotes=pa.int32(),
                fetched_at=TIME,
            ),
            "comment_edits": _build_table(
                self.with_copies(edits),
                comment_id=pa.int64(),
                fetched_at=TIME,
                is_removed=pa.bool_(),
                body=pa.string(),
            ),
            "comment_labels": _build_table(
                labels, comment_id=pa.int64(), stance=pa.string()
            ),
        }

    def replies(self, depth: int) -> list | None:
        nodes = []
        for _ in range(self.random.randrange(4)):
            node = {
                "comment_id": self.sometimes(self.random.randrange(5), [None]),
                "created_utc": self.sometimes(
                    to_epoch_seconds(START) + 86_400 * self.random.randrange(60, 63),
                    INVALID_TIMES,
                ),
                "body": self.sometimes(self.text(), ["ABC good"], 0.3),
                "is_placeholder": self.sometimes(False, [True, None], 0.3),
            }
            nodes.append(
                self.sometimes(
                    node | {"replies": self.replies(depth - 1)} if depth > 1 else node,
                    [None],
                )
            )
        return self.sometimes(nodes, [None], 0.15)

    def threads(self) -> pa.Table:
        node_fields = [
            ("comment_id", pa.int64()),
            ("created_utc", pa.float64()),
            ("body", pa.string()),
            ("is_placeholder", pa.bool_()),
        ]
        replies_type = pa.list_(pa.struct(node_fields))
        for _ in range(3):
            replies_type = pa.list_(
                pa.struct([*node_fields, ("replies", replies_type)])
            )
        rows = [
            (post_id, START + timedelta(days=n), self.replies(4))
            for post_id in range(22, 42)
            for n in range(2)
        ]
        return _build_table(
            self.with_copies(rows),
            post_id=pa.int64(),
            fetched_at=TIME,
            replies=replies_type,
        )

    def record(self, is_quote: bool) -> dict:
        ticker = self.sometimes(
            "ABC", ["ECHO", "abc", " ABC", "", "ELEVENCHARS", "🚀" * 10, None, 7], 0.4
        )
        edge_case_dates = [
            "2024-9-3",
            "2024-10",
            " 2024-10-02 ",
            "2024-10-02T09:30",
            "2024-02-30",
            "202410",
            "",
            None,
        ]
        day = self.sometimes(
            self.random.choice(["2024-09-30", "2024-10-01", "2024-10-02"]),
            edge_case_dates,
            0.2,
        )

        def fuzz_number(value):
            return self.sometimes(
                value, [None, nan, inf, "NaN", "1.5", True, -0.0, 0, 2], 0.1
            )

        if is_quote:
            field_names = ("Current Price", "Change", "Change (%)")
            numeric_fields = {
                name: fuzz_number(self.random.choice([226.21, 1.5]))
                for name in field_names
            }
            return {"Ticker": ticker, **numeric_fields, "Date": day}
        count = self.sometimes(3, [None, 0, 4, 2.5, "3", 2**31], 0.2)
        mean = fuzz_number(self.random.choice([0.25, -1.0]))
        return {
            "stock": ticker,
            "date": day,
            "average_sentiment": mean,
            "comment_count": count,
        }

    def messages(self, is_quote: bool) -> pa.Table:
        rows = []
        for i in range(400):
            fields = {
                k: v
                for k, v in self.record(is_quote).items()
                if self.random.random() > 0.02
            }
            value = self.sometimes(
                json.dumps(fields, ensure_ascii=False).encode(), MALFORMED_MESSAGES, 0.1
            )
            sent_at = START + timedelta(
                days=20, hours=4 * (i + self.random.randrange(-6, 6))
            )
            if rows and self.random.random() < 0.2:
                value, sent_at = rows[-1][3:]
            partition = i % 3 if i < 300 else i % 4
            rows.append(
                (
                    i // 2,
                    partition,
                    self.sometimes(b"ABC", [None, b"\xff"], 0.2),
                    value,
                    sent_at,
                )
            )
        binary_columns = {"msg_key": pa.binary(), "msg_value": pa.binary()}
        return _build_table(
            rows,
            msg_offset=pa.int64(),
            msg_partition=pa.int32(),
            **binary_columns,
            sent_at=TIME,
        )


def write(folder: Path, keep_rows: bool = True) -> str:
    """Write all tables to ``folder`` as Parquet. If ``keep_rows`` is false, write empty tables."""
    generator = _TableGenerator()
    entries = [(*entry, 10 * position - 20) for position, entry in enumerate(WATCHLIST)]
    tables = {
        "watchlist": _build_table(
            entries[::-1], ticker=pa.string(), company=pa.string(), list_pos=pa.int64()
        ),
        "lexicon": _build_table(
            LEXICON, token=pa.string(), kind=pa.string(), valence=pa.float64()
        ),
        "price_bars": generator.bars(),
        "wide_bars": generator.wide_bars(),
        **generator.forum(),
        "forum_threads": generator.threads(),
        "quote_messages": generator.messages(is_quote=True),
        "sentiment_messages": generator.messages(is_quote=False),
    }
    for name, table in tables.items():
        pq.write_table(
            table if keep_rows else table.slice(0, 0), folder / f"{name}.parquet"
        )
    return str(folder)

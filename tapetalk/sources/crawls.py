"""Reader for JSON Lines forum crawls with arbitrarily nested reply trees.

Each line is ``{"post_id": 1, "replies": [...]}``, and each reply has ``comment_id``, ``created_utc``,
``body`` and its own ``replies``. Spark schemas have a fixed depth and JSON libraries are recursive,
so the trees are parsed iteratively with an explicit stack.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

FLAT_COMMENTS = "comment_id bigint, post_id bigint, parent_id bigint, depth int, created_utc double, body string"

_ARROW_COLUMNS = {
    "comment_id": pa.int64(),
    "post_id": pa.int64(),
    "parent_id": pa.int64(),
    "depth": pa.int32(),
    "created_utc": pa.float64(),
    "body": pa.string(),
}
_JSON_SEPARATOR = re.compile(r"\s*[,:]?\s*")
_SURROGATE_PATTERN = re.compile("[\ud800-\udfff]")
_ROWS_PER_BATCH = 10_000


def read_crawl(spark: SparkSession, path: str) -> DataFrame:
    """Flatten reply trees into one row per comment, with its ``parent_id`` and zero-based ``depth``.

    Nodes marked ``is_placeholder`` are dropped, but their replies are kept. Null nodes and blank
    lines are skipped. A malformed line fails the job, since skipping it would lose an entire tree.
    """

    def flatten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for line in batch["value"]
            for row in _parse_comments(line.as_py())
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, pa.schema(_ARROW_COLUMNS))

    lines = spark.read.option("recursiveFileLookup", True).text(path)
    return lines.filter(r"value RLIKE r'\S'").mapInArrow(flatten, FLAT_COMMENTS)


def _parse_comments(line: str) -> Iterator[dict]:
    (root, _, _), *nodes = _parse_nodes(line.strip())
    for node, parent, depth in nodes:
        if not node.get("is_placeholder"):
            yield {
                "comment_id": node.get("comment_id"),
                "post_id": root.get("post_id"),
                "parent_id": parent.get("comment_id") if depth else None,
                "depth": depth,
                "created_utc": node.get("created_utc"),
                "body": node.get("body") and _SURROGATE_PATTERN.sub("�", node["body"]),
            }


def _parse_nodes(text: str) -> list[tuple[dict, dict | None, int]]:
    """Parse a tree into ``(node, parent, depth)`` tuples, root first. Top-level replies have depth 0."""
    decode_value = json.JSONDecoder().raw_decode
    nodes, stack, pos, in_array = [], [], 0, True
    while stack or not nodes:
        pos = _JSON_SEPARATOR.match(text, pos).end()
        if in_array and text.startswith("{", pos):
            nodes.append(({}, stack[-1] if stack else None, len(stack) - 1))
            stack.append(nodes[-1][0])
        elif not in_array and text.startswith("}", pos):
            stack.pop()
        elif not (in_array and stack and text.startswith("]", pos)):
            key, pos = decode_value(text, pos)
            if in_array and key is None:
                continue
            if in_array or not isinstance(key, str):
                raise json.JSONDecodeError(
                    "Expecting a reply or one of its fields", text, pos
                )
            pos = _JSON_SEPARATOR.match(text, pos).end()
            if key != "replies" or not text.startswith("[", pos):
                stack[-1][key], pos = decode_value(text, pos)
                continue
        pos, in_array = pos + 1, not in_array
    if pos < len(text):
        raise json.JSONDecodeError("Extra data", text, pos)
    return nodes

"""Batch identifiers for detecting redelivered batches and making writes idempotent."""

from __future__ import annotations

from typing import NamedTuple


class BatchId(NamedTuple):
    """A writer ID and its increasing batch number. Stores skip numbers already seen from that writer."""

    writer: str
    number: int

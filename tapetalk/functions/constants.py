"""Small lookup tables as query plan literals, for use inside array functions where joins are not possible."""

from __future__ import annotations

import json
from collections.abc import Mapping
from zlib import crc32

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit

_ENTRIES_PER_BUCKET = 4


def nested_literal(value: object, data_type: str) -> Column:
    """Build a single literal from nested lists and dicts, avoiding one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def bucketed_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing.

    Spark map lookups are linear scans, so the entries are hashed into many small buckets.
    """
    buckets: list[dict[str, str]] = [
        {} for _ in range(len(mapping) // _ENTRIES_PER_BUCKET + 1)
    ]
    for entry_key, value in mapping.items():
        buckets[crc32(entry_key.encode()) % len(buckets)][entry_key] = value
    bucket_index = (F.crc32(key.cast("binary")) % len(buckets)).cast("int")
    return nested_literal(buckets, "array<map<string, string>>")[bucket_index][key]

"""Which members and types the ERP's replies hold, and since when."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersync.operators.replies import distinct_replies

PROFILE = "resource string, path string, type string, replies long, occurrences long, first_at timestamp_ntz, last_at timestamp_ntz"
TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _members(pairs: list[tuple]) -> dict:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise ValueError("repeated member")
    return found


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


# numbers count by their type alone, so their digits are not read
DECODER = json.JSONDecoder(object_pairs_hook=_members, parse_constant=_no_constant,
                           parse_int=lambda digits: 0.0, parse_float=lambda digits: 0.0)


def value_types(body: str) -> Counter:
    """How often each (path, type) occurs in a body; nothing if it isn't valid JSON,
    repeats a member of an object or is nested deeper than the parser goes."""
    found: Counter = Counter()
    try:
        todo = [("$", DECODER.decode(body))]
    except (ValueError, RecursionError):
        return found
    while todo:
        path, value = todo.pop()
        found[path, TYPES[type(value)]] += 1
        if isinstance(value, dict):
            todo += [(f"{path}.{name}", v) for name, v in value.items()]
        elif isinstance(value, list):
            todo += [(f"{path}[]", v) for v in value]
    return found


def reply_structure(responses: DataFrame) -> DataFrame:
    """One row per resource, path and type of the values in successful replies.

    Nesting has no fixed depth, so bodies are read in Arrow batches.  Each batch is
    counted before the shuffle, which carries a row per path and not the values."""
    names = ["resource", "path", "type", "replies", "occurrences", "first_at", "last_at"]
    kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.timestamp("us"), pa.timestamp("us")]

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict = {}
            for row in batch.to_pylist():
                at = row["received_at"]
                for (path, kind), n in value_types(row["body"]).items():
                    key = row["resource"], path.encode("utf-8", "replace").decode(), kind
                    replies, values, first, last = seen.get(key, (0, 0, at, at))
                    seen[key] = replies + 1, values + n, min(first, at), max(last, at)
            rows = [dict(zip(names, (*key, *facts))) for key, facts in seen.items()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, kinds))))

    bodies = distinct_replies(responses.filter("status = 200 AND body IS NOT NULL AND received_at IS NOT NULL"))
    return (bodies.select("resource", "body", "received_at").mapInArrow(profile, PROFILE).groupBy("resource", "path", "type")
            .agg(F.sum("replies").alias("replies"), F.sum("occurrences").alias("occurrences"),
                 F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")))

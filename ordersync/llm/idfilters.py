"""Which rows may belong to a set of ids, told without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersync.llm.textarrays import mix

#: Most bits of a filter (16 MB).  With more ids than about a sixteenth of it, more other rows pass too.
MOST_BITS = 1 << 27
_HASHES = 3


def _places(ids: np.ndarray, bits: int) -> np.ndarray:
    return np.concatenate([mix(ids.astype(np.int64).view(np.uint64), seed) & np.uint64(bits - 1) for seed in range(_HASHES)]).reshape(_HASHES, -1)


def id_filter(ids: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A Bloom filter of the column `doc_id`: a function that is true for all its ids and few others.

    Tasks send the words they set, combined on the way, so the driver gets at
    most `MOST_BITS`, however many ids there are.
    """
    bits = min(MOST_BITS, 1 << max(16, (16 * ids.count()).bit_length()))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.unique(_places(batch.column(0).drop_null().to_numpy(), bits))
            word, first = np.unique(at >> np.uint64(6), return_index=True)
            if len(word):
                masks = np.bitwise_or.reduceat(np.uint64(1) << (at & np.uint64(63)), first)
                yield pa.record_batch([word.astype(np.int64), masks.view(np.int64)], ["word", "mask"])

    found = ids.select("doc_id").mapInArrow(words, "word long, mask long").groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
    table = np.zeros(bits // 64, np.uint64)
    table[found.column("word").to_numpy()] = found.column("mask").to_numpy().view(np.uint64)

    def may_hold(some: np.ndarray) -> np.ndarray:
        at = _places(some, bits)
        return (table[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).all(axis=0)

    return may_hold

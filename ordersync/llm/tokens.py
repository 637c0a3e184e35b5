"""Encode text columns through a dictionary of distinct text units.

Both tokenisers used here encode a text unit by unit: no token crosses a unit's
border.  Arrow finds the distinct units of a piece of text, each distinct unit
is encoded once, and `take` lays the results out in text order.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

#: Distinct units remembered by one Python worker.
REMEMBERED_UNITS = 1_000_000


def distinct_units(data: np.ndarray, starts: np.ndarray) -> pa.DictionaryArray:
    """The byte strings that begin at `starts`, dictionary-encoded, without a copy of the data."""
    ends = np.append(starts, len(data)).astype(np.int64)
    data = np.ascontiguousarray(data)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(data)).dictionary_encode()


class UnitCodes:
    """Token ids of text units, kept as little-endian 32-bit bytes.

    `encode` turns a list of units it has not met into one `bytes` for each.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode = encode
        self.known: dict[str, bytes] = {}

    def ids(self, units: pa.DictionaryArray, first_unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in text order, and where each row's ids start (`first_unit` per row, one more at the end)."""
        if not len(units):
            return np.zeros(0, np.uint32), np.zeros(len(first_unit), np.int64)
        if len(self.known) > REMEMBERED_UNITS:
            self.known.clear()
        texts = units.dictionary.to_pylist()
        new = [x for x in texts if x not in self.known]
        self.known.update(zip(new, self.encode(new), strict=True))
        codes = pa.array([self.known[x] for x in texts], pa.large_binary()).take(units.indices)
        ends = np.frombuffer(codes.buffers()[1], np.int64)[: len(codes) + 1] // 4
        raw = codes.buffers()[2]
        ids = np.frombuffer(raw, np.uint32, count=int(ends[-1])) if ends[-1] else np.zeros(0, np.uint32)
        return ids, ends[first_unit]

"""Whole texts handed to array code: Arrow batches cut by bytes, and words as 64-bit hashes.

A batch of rows may hold megabytes of text in a few rows, so every operator
works on slices of at most ``SLICE_BYTES`` (a longer text is a slice of its
own). Memory then follows the longest text, not the number of rows. Unless the
session says how large Arrow batches may be, they are held to four slices.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(df: DataFrame, text: str, results: str, setup: Callable[[], Callable[[pa.Array], Sequence[pa.Array]]],
              keep: Sequence[str] | None = None, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Add columns computed from the ``text`` column of every row.

    ``results`` declares the new columns (DDL). ``setup`` runs once per task
    and returns the function that turns a slice of texts, of at most ``slice_bytes``
    or one text, into one array per new column. ``keep`` names the columns to carry along (default: all). A
    kept column that has the name of a new one gives way to it. Null texts
    reach the function as empty ones.
    """
    if df.sparkSession.conf.get(BATCH_BYTES, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES, 4 * SLICE_BYTES)
    added = StructType.fromDDL(results)
    kept = [c for c in (df.columns if keep is None else keep) if c not in added.names]
    at = kept.index(text) if text in kept else len(kept)
    source = df.select(*[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(kept)],
                       *([F.col(f"`{text}`").alias(f"k{at}")] if at == len(kept) else []))
    schema = StructType()
    for i in range(len(kept)):
        schema.add(source.schema[i])
    for i, field in enumerate(added):
        schema.add(f"r{i}", field.dataType)
    width = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = setup()
        names = [f"k{i}" for i in range(width)] + [f"r{i}" for i in range(len(added))]
        for batch in batches:
            texts = plain_texts(batch.column(at))
            for start, stop in text_slices(texts, slice_bytes):
                found = work(texts.slice(start, stop - start))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(start, stop - start) for i in range(width)] + list(found), names=names)
            # The next batch is read before these names take new values.
            batch = texts = found = None
        work = None
        release_memory()

    out = source.mapInArrow(run, schema)
    return out.toDF(*kept, *added.names)


def release_memory() -> None:
    """Hand back what Arrow and the C library keep of freed memory: a worker waits for other tasks, beside those that run."""
    pa.default_memory_pool().release_unused()
    # Only glibc has this function, and only glibc keeps so much.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def plain_texts(column: pa.Array) -> pa.Array:
    """The column as large strings without nulls."""
    return column.cast(pa.large_string()).fill_null("")


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold at most ``limit`` bytes, or one row."""
    offsets = text_offsets(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
        yield start, min(stop, len(texts))
        start = stop


def text_offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]


# Word characters by UTF-8 byte: every byte of a character beyond ASCII counts as one.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False

# A word's hash is a polynomial over random byte values, modulo 2 ** 64; an odd base can be inverted.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_FACTORS = np.random.default_rng(8).integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, count: int) -> np.ndarray:
    held = _powers.get(base)
    if held is None or len(held) < count:
        held = np.full(max(count, SLICE_BYTES + 1), base, np.uint64)
        held[0] = 1
        held = np.cumprod(held, dtype=np.uint64)
        if count <= 4 * SLICE_BYTES:
            _powers[base] = held
    return held[:count]


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Words:
    """Words of a slice of texts, A-Z lower-cased: ``hashes`` in order; text i owns ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray):
        offsets = text_offsets(texts)
        data = texts.buffers()[2]
        data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        inside = word_bytes[data]
        filled = offsets[:-1] < offsets[1:]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        first = offsets[:-1][filled]
        opens[first] = inside[first]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        last = offsets[1:][filled] - 1
        closes[last] = inside[last]
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _power(_BASE, len(data)), dtype=np.uint64, out=self._sums[1:])
        self.hashes = self.prefixes(None)
        self.bounds = np.searchsorted(self.starts, offsets)
        self.texts = len(texts)

    def prefixes(self, size: int | None) -> np.ndarray:
        """Hashes of the first ``size`` bytes of each word (None: of whole words)."""
        ends = self.ends if size is None else np.minimum(self.ends, self.starts + size)
        return mix((self._sums[ends] - self._sums[self.starts]) * _power(_INVERSE, len(self._sums))[self.starts])

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(self.texts), self.counts())

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Position and hash of each run of ``size`` words that stays inside one text."""
        room = np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.hashes))
        at = np.flatnonzero(room >= size)
        return at, run_hashes(self.hashes, at, size)


def run_hashes(words: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` words from each position on."""
    total = np.full(len(at), size, np.uint64)
    for j in range(size):
        total += words[at + j] * _FACTORS[j % 64]
    return mix(total)


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each text's values."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def list_array(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)

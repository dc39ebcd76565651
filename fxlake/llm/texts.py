"""Vectorised text primitives shared by the operators of this package.

Texts reach Python in Arrow batches. Words, word windows and character n-grams
are hashed with numpy over the whole text at once, so the cost per character is
a few nanoseconds and no text is ever cut to a prefix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, at least ``n`` of each."""
    if len(_powers["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products over the last axis, in the calling thread.

    The ``@`` operator may start a thread pool, which hangs in the forked
    Python workers of Spark.
    """
    return np.einsum("...i,...i->...", a, b)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a finalizer, one to one)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


# Bytes of a word: ASCII letters (folded to lower case), digits, and all bytes of other scripts.
_WORD_BYTES = bytes(
    ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 0 for b in range(128)
) + bytes(range(128, 256))


def lower_bytes(text: str) -> bytes:
    """The lower-cased text in UTF-8."""
    return text.lower().encode("utf-8", "replace")


def word_spans(encoded: bytes, kinds: bytes = _WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word of an encoded text.

    ``kinds`` maps each byte to the one that counts in the hash, 0 between words.
    """
    data = np.frombuffer(encoded.translate(kinds), np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    np.not_equal(data, 0, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts, ends


def shingles(text: str, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's ``size``-word windows.

    A text with fewer words has one window, all its words; a text without a
    word has none.
    """
    words, _, _ = word_spans(lower_bytes(text))
    if not len(words):
        return words
    size = min(size, len(words))
    up, _ = _power_tables(size + 1)
    count = len(words) - size + 1
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total += words[k : k + count] * up[k + 1]
    return np.unique(mix(total))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case letter of every code point; a space for all that are no letters."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def letter_codes(text: str) -> np.ndarray:
    """Lower-case letters of the text with single spaces between and around words."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    codes = np.concatenate(([np.uint32(32)], _letters()[codes], [np.uint32(32)]))
    blank = codes == 32
    keep = np.ones(len(codes), bool)
    keep[1:] = ~(blank[1:] & blank[:-1])
    return codes[keep]


def ngram_buckets(codes: np.ndarray, size: int, bits: int) -> np.ndarray:
    """Bucket (``bits`` wide) of every ``size``-character window of the codes."""
    count = max(0, len(codes) - size + 1)
    total = np.full(count, size, np.uint32)
    for k in range(size):
        total += codes[k : k + count]
        total *= np.uint32(0x9E3779B1)
    total ^= total >> np.uint32(15)
    total *= np.uint32(0x85EBCA6B)
    total >>= np.uint32(32 - bits)
    return total.astype(np.int64)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Cut batches small, so that few texts exist as Python strings at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def count_buckets(texts: DataFrame, buckets: Callable[[str], np.ndarray], size: int) -> np.ndarray:
    """How many texts of a one-column table hold each of ``size`` buckets; last, all texts.

    Each task sends one row per bucket, and Spark adds them up, so the driver
    gets ``size + 1`` numbers however many texts there are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                total[np.unique(buckets(text))] += 1
                total[size] += 1
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int64()), pa.array(total[found], pa.int64())], ["bucket", "n"])

    counts = texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(size + 1, np.int64)
    for row in counts.collect():
        out[row.bucket] = row.n
    return out


def map_rows(df: DataFrame, function: Callable[..., tuple], schema: str,
             keep: int = 1) -> DataFrame:
    """Apply ``function`` to each row of ``df`` in Arrow batches.

    The first ``keep`` columns pass through untouched; the function gets the
    others as arguments and returns the new columns' values. ``schema`` names
    all output columns.
    """
    arrow = _arrow_schema(df, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [function(*row) for row in zip(*(c.to_pylist() for c in batch.columns[keep:]))]
            made = [pa.array(values, field.type) for values, field in zip(zip(*rows), arrow[keep:])]
            yield pa.RecordBatch.from_arrays(
                [c.cast(f.type) for c, f in zip(batch.columns[:keep], arrow)] + made,
                schema=pa.schema(arrow))

    return df.mapInArrow(run, schema)


def _arrow_schema(df: DataFrame, schema: str) -> list[pa.Field]:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return list(to_arrow_schema(StructType.fromDDL(schema)))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def id_remainder(column: str, modulus: int) -> Column:
    """Remainder of the CRC-32 of a column's text; NULL for a NULL column."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus

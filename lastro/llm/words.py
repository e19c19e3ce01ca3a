"""Words of whole texts as flat numpy arrays, for the operators that run inside Arrow batches.

A word is a run of anything but space, tab, line feed, vertical tab, form feed and
carriage return, as in ``bytes.split``.  Hashes are the same in every
process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash

#: Text handled at once inside a task; one longer text still goes through whole.
PIECE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_LONG_WORD = 128
_KEPT_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_GAPS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def pieces(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, cut so that each holds about ``PIECE_BYTES`` of text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = np.array([len(v) if v is not None else 0 for v in byte_texts(batch, text)], dtype=np.int64)
        group = np.cumsum(sizes) // PIECE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def byte_texts(batch: pa.RecordBatch, text: str = "text") -> list[bytes]:
    """The texts of a batch as UTF-8; a null text is empty."""
    column = batch.column(batch.schema.get_field_index(text))
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def spans(lengths: np.ndarray) -> np.ndarray:
    """Start offsets of consecutive runs of these lengths, with the total at the end."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of all texts, end to end, and the number of words of each text."""
    joined = b" ".join(texts) + b" " * 9
    letters = np.frombuffer(joined, dtype=np.uint8)
    gap = _GAPS[letters]
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    if not gap[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[0::2], edges[1::2]
    text_starts = spans(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1)
    lengths = np.diff(np.searchsorted(starts, text_starts))
    return _hashed_slices(joined, starts, ends), lengths


def _hashed_slices(joined: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the byte ranges, eight bytes of every word at a time."""
    eights = np.ndarray(shape=(len(joined) - 7,), dtype="<u8", buffer=joined, strides=(1,))
    sizes = ends - starts
    hashes = mixed(sizes.astype(np.uint64) + np.uint64(_MULTIPLIER))
    left = np.flatnonzero(sizes <= _LONG_WORD)
    for done in range(0, _LONG_WORD, 8):
        if not len(left):
            break
        rest = np.minimum(sizes[left] - done, 8)
        block = eights[starts[left] + done] & _KEPT_BYTES[rest]
        hashes[left] = mixed(hashes[left] * np.uint64(_MULTIPLIER) + block)
        left = left[rest == 8]
        left = left[sizes[left] > done + 8]
    for word in np.flatnonzero(sizes > _LONG_WORD):
        hashes[word] = xxhash.xxh3_64_intdigest(joined[starts[word]:ends[word]])
    return hashes


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def range_hashes(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash of ``sizes[i]`` words from ``starts[i]`` on, for many ranges of any length."""
    # Differences of one running sum; odd multipliers have an inverse modulo 2**64.
    powers = _powers(_MULTIPLIER, len(hashes) + 1)
    running = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(hashes * powers[:-1], dtype=np.uint64)))
    total = (running[starts + sizes] - running[starts]) * _powers(pow(_MULTIPLIER, -1, 1 << 64), len(hashes) + 1)[starts]
    return mixed(total + np.asarray(sizes, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that start at each position (``len - size + 1`` values).

    Positions near the end of a text run into the next one; callers leave those out.
    """
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    if size > 8:
        return range_hashes(hashes, np.arange(count), np.full(count, size))
    return pattern_hashes(hashes, range(size))


def pattern_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash of the words at these ascending ``offsets`` from each position, as if they stood side by side."""
    count = max(0, len(hashes) - offsets[-1])
    total = np.zeros(count, dtype=np.uint64)
    for offset in offsets:
        total = total * np.uint64(_MULTIPLIER) + hashes[offset:offset + count]
    return mixed(total)


def _powers(base: int, count: int) -> np.ndarray:
    values = np.full(count, base, dtype=np.uint64)
    if count:
        values[0] = 1
    return np.cumprod(values, dtype=np.uint64)


def signed(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as the bigint column Spark can hold."""
    return pa.array(np.ascontiguousarray(values, dtype=np.uint64).view(np.int64))

"""Words and windows of many texts at once, as numpy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
ODD = U(0x9E3779B97F4A7C15)

#: One random number for each byte value; fixed, since copies of a text must get the same numbers everywhere.
BYTE_IDS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=U)

#: Bytes that belong to words: all but space, tab, line breaks, vertical tab and form feed.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of letters and digits, and of all characters outside ASCII.
ALNUM = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def column_bytes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, end to end, and its n + 1 offsets; null counts as empty."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(array, pa.ChunkedArray):
        array = pa.concat_arrays(array.chunks) if array.num_chunks else pa.array([], pa.large_string())
    array = array.cast(pa.large_binary()).fill_null(b"")
    _, ends, data = array.buffers()
    offsets = np.frombuffer(ends, np.int64)[array.offset : array.offset + len(array) + 1] if len(array) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def portions(batches: Iterator[pa.RecordBatch], size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in parts with about ``size`` bytes of text, so that arrays made from them stay small."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(ends):
            last = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size)))
            yield batch.slice(at, last - at)
            at = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(29))


_powers: dict[str, np.ndarray] = {}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ODD and of its inverse modulo 2**64, at least n of each."""
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", int(ODD)), ("down", pow(int(ODD), -1, 2**64))):
            steps = np.full(n, base, U)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=U)
    return _powers["up"], _powers["down"]


def words(data: np.ndarray, offsets: np.ndarray, keep: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of each text start and end, and each text's number of words.

    A word is a longest run of ``keep`` bytes inside one text.
    """
    inside = keep[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def word_ids(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: int = 1 << 18) -> np.ndarray:
    """A 64-bit number for each word, the same for equal words everywhere."""
    out = np.empty(len(starts), U)
    first = 0
    while first < len(starts):  # some words at a time, so that the arrays stay small
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + step)))
        lo, hi = starts[first], ends[last - 1]
        up, down = _power(int(hi - lo) + 1)
        sums = np.zeros(hi - lo + 1, U)
        np.cumsum(BYTE_IDS[data[lo:hi]] * up[: hi - lo], out=sums[1:])
        s, e = starts[first:last] - lo, ends[first:last] - lo
        out[first:last] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(U))
        first = last
    return out


def joined(ids: np.ndarray, more: np.ndarray, offset: int) -> np.ndarray:
    """Numbers of longer windows, from those of a window and of the one that starts ``offset`` later."""
    n = min(len(ids), len(more) - offset)
    if n <= 0:
        return np.zeros(0, U)
    x = ids[:n] * ODD + more[offset : offset + n]
    return x ^ (x >> U(31))


def window_ids(ids: np.ndarray, length: int) -> np.ndarray:
    """A number for each window of ``length`` units, built by doubling the window."""
    size = 1
    while size * 2 <= length:
        ids, size = joined(ids, ids, size), size * 2
    return joined(ids, ids, length - size) if size < length else ids


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def window_starts(lengths: np.ndarray, width: int) -> np.ndarray:
    """Which units start a window of ``width`` units inside their own text."""
    ends = np.cumsum(lengths)
    ok = np.ones(int(ends[-1]) if len(ends) else 0, bool)
    for lo, hi in zip(np.maximum(ends - lengths, ends - width + 1), ends, strict=True):
        ok[lo:hi] = False
    return ok


def all_window_ids(units: Callable[[int, int], np.ndarray], count: int, length: int, step: int = 1 << 16) -> np.ndarray:
    """``window_ids`` of all ``count`` units, some at a time; ``units`` gives those from one place to another."""
    out = np.empty(max(0, count - length + 1), U)
    for at in range(0, len(out), step):
        out[at : at + step] = window_ids(units(at, min(count, at + step + length - 1)), length)
    return out


def landmarks(grams: np.ndarray, lengths: np.ndarray, width: int, gram: int, step: int = 1 << 16) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows of ``width`` units with the same smallest ``gram``-unit window inside.

    ``grams`` has the numbers of the short windows. Equal windows have the same smallest
    one, wherever they lie. Returns the first and the end place of each run, and the
    number of its short window.
    """
    inside, count = width - gram + 1, max(0, len(grams) + gram - width)
    heads, low = [np.zeros(0, np.int64)], np.empty(count, U)
    for at in range(0, count, step):
        part = low[at : at + step]
        part[:] = smallest(mix(grams[at : at + len(part) + inside - 1]), inside)
        heads.append(np.flatnonzero(part[1:] != part[:-1]) + at + 1)
    begin = np.cumsum(lengths) - lengths
    end = begin + lengths - width + 1
    begin, end = begin[lengths >= width], end[lengths >= width]
    starts = np.unique(np.concatenate([*heads, np.arange(0, count, step), begin, end]))
    text = np.searchsorted(begin, starts, side="right") - 1
    ok = (text >= 0) & (starts < count)
    ok[ok] = starts[ok] < end[text[ok]]
    ends = np.r_[starts[1:], count][: len(starts)]
    return starts[ok], ends[ok], mix(low[starts[ok]] + ODD)  # spread again, as smallest numbers are all small


def spread(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All places of the given runs."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def windows_at(grams: np.ndarray, places: np.ndarray, width: int, gram: int) -> np.ndarray:
    """Numbers of the windows of ``width`` units at ``places``, from those of the ``gram``-unit windows inside."""
    out = grams[places]
    for offset in range(gram, width, gram):
        out = out * ODD + grams[places + min(offset, width - gram)]
        out ^= out >> U(31)
    return out


def in_earlier_text(numbers: np.ndarray, texts: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which windows also start in a text with a smaller id; ``texts`` has each window's text, in order."""
    _, first, back = np.unique(numbers, return_index=True, return_inverse=True)
    return ids[texts[first]][back] < ids[texts]


def covered(n: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Which of n units lie in a window of ``width`` units that begins at one of ``starts``."""
    edges = np.zeros(n + 1, np.int32)
    edges[starts] += 1
    edges[starts + width] -= 1
    return np.cumsum(edges[:-1]) > 0

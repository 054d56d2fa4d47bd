"""Vectorised text handling inside Arrow tasks: UTF-8 bytes, words, rolling hashes, whole groups.

All functions work on the flat UTF-8 buffer of a block of texts. Texts are never decoded, so the
cost is a few array operations per byte. Hashes are polynomials modulo 2**64, which makes the
hash of any slice a difference of two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 1 << 20
LONG_WORD = 256
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_powers: dict[int, np.ndarray] = {}

#: Separators of plain words: the space and the control characters tab to carriage return.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Letters, digits and everything outside ASCII.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
#: Byte map that lower-cases the letters A to Z and leaves every other byte alone.
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts of a string or binary column, and each text's offsets; null is empty."""
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    if len(column) == 0 or ends is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts hold about ``limit`` bytes; a longer text is a slice of its own."""
    pa.default_memory_pool().release_unused()  # workers live on after a task, with what it has left behind
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
    pa.default_memory_pool().release_unused()


def first_of_each(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The batches without rows whose whole-number key an earlier row of the task has."""
    seen: set[int] = set()
    for batch in batches:
        keys, at = np.unique(batch.column(key).to_numpy(), return_index=True)
        new = np.array([k not in seen for k in keys.tolist()], bool)
        seen.update(keys[new].tolist())
        yield batch.take(pa.array(np.sort(at[new])))


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str], limit: int = 8 << 20) -> Iterator[pa.Table]:
    """Tables of whole key groups of about ``limit`` bytes, from batches sorted by the keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        held.append(batch)
        if sum(b.nbytes for b in held) < limit:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        same = np.ones(table.num_rows, bool)
        for key in keys:
            values = table.column(key).to_numpy()
            same &= values == values[-1]
        cut = int(table.num_rows - np.argmin(same[::-1])) if not same.all() else 0
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def powers(n: int, base: int = 0) -> np.ndarray:
    """Powers 0 to n - 1 of an odd base; a negative ``base`` number selects the inverse."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        value = _BASES[base] if base >= 0 else pow(_BASES[-base - 1], -1, 1 << 64)
        steps = np.full(max(n, 1 << 16), value, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slice_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = 0) -> np.ndarray:
    """64-bit hash of ``values[start:end]`` for every pair of bounds."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values.astype(np.uint64) * powers(len(values), base), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(len(values) + 1, -base - 1)[starts])


def word_bounds(data: np.ndarray, offsets: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the number of words before each text (one more entry at the end).

    ``word`` tells for every byte value whether it belongs to words.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside[1:]
    cuts = offsets[offsets > 0] - 1
    after[cuts] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = 0) -> np.ndarray:
    """64-bit hash of every word.

    Certain pairs of words of 1,024 letters and more have equal polynomials whatever the base, so long words get
    a hash of another kind.
    """
    hashes = slice_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends, base)
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i]:ends[i]].tobytes(), seed=base)
    return hashes


def sliding(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """``pick`` over ``values[i:i + width]`` for every i; shorter windows at the end."""
    out, reach = values.copy(), 1
    while reach * 2 <= width and reach < len(out):
        out[:-reach] = pick(out[:-reach], out[reach:])
        reach *= 2
    rest = width - reach
    if rest and rest < len(out):
        out[:-rest] = pick(out[:-rest], out[rest:])
    return out


def expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... (count of them) of every pair, in one array."""
    counts = counts.astype(np.int64)
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))


def runs(flags: np.ndarray, breaks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every run of true flags; a run also ends before each position in ``breaks``."""
    before = np.zeros(len(flags), bool)
    before[1:] = flags[:-1]
    if breaks is not None:
        before[breaks[breaks < len(flags)]] = False
    starts = np.flatnonzero(flags & ~before)
    stops = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=stops[1:])
    ends = np.append(stops[starts][1:], stops[-1]) if len(starts) else stops[:0]
    return starts, ends - stops[starts]

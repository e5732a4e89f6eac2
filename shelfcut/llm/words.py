"""Words of Arrow text columns as NumPy arrays: boundaries, hashes and runs of words.

A word is a run of bytes other than space and the controls 0x09-0x0D, so UTF-8 text
never needs decoding.  Work goes chunk by chunk (a MB of text), so memory stays
bounded however long a batch is; a single very long text is a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

# Odd multipliers of the SplitMix64 finalizer.
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * _MIX_A
    h = (h ^ (h >> np.uint64(27))) * _MIX_B
    return h ^ (h >> np.uint64(31))


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of at most ``limit`` bytes of text (one row at least)."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array and the offsets between them; null texts are empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of several texts: byte spans, and for each text the span of its words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # words of text i are first[i] .. first[i + 1]
    offsets: np.ndarray  # and its bytes offsets[i] .. offsets[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """For each word the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, taken eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        octets = np.ndarray((len(self.data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
        left = self.ends - self.starts
        out = left.astype(np.uint64)
        at, todo = self.starts, slice(None)
        while len(at):
            keep = np.minimum(left, 8).astype(np.uint64) * np.uint64(8)
            part = octets[at] & (~np.uint64(0) >> (np.uint64(64) - keep))
            out[todo] = mix(out[todo] * _MIX_A + part + np.uint64(1))
            more = np.flatnonzero(left > 8)
            at, left = at[more] + 8, left[more] - 8
            todo = more if isinstance(todo, slice) else todo[more]
        return out

    def take(self, which: np.ndarray) -> list[bytes]:
        """The bytes of some words."""
        raw = self.data.tobytes()
        return [raw[a:b] for a, b in zip(self.starts[which].tolist(), self.ends[which].tolist())]


def split_words(texts: pa.Array, lower: bool = False, gaps: bytes = b"") -> Words:
    """Find the words of every text; with ``lower``, A-Z become a-z first, and ``gaps`` separate words too."""
    data, offsets = text_bytes(texts)
    if gaps:
        table = np.arange(256, dtype=np.uint8)
        table[list(gaps)] = 0x20
        data = table[data]
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~IS_SPACE[data]
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    edges = offsets[1:-1]  # a word ends with its text
    opens, closes = inside & ~before, before & ~inside
    opens[edges] = inside[edges]
    closes[edges] = before[edges]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive words, by doubling; shorter than the input by length - 1."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, power, covered = None, hashes, 0
    width = 1
    while covered < length:
        if length & width:
            part = power[covered : covered + n]
            out = part if out is None else mix(out * _MIX_B + part)
            covered += width
        if covered < length:
            power = mix(power[:-width] * _MIX_A + power[width:])
            width *= 2
    return out

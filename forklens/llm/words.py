"""Words and their hashes for whole Arrow batches of texts, in numpy.

Works on the UTF-8 bytes of a batch at once, so no Python code runs per word.
A word is a run of word bytes; A to Z count as a to z.  Hashes are 64 bits
wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are taken together up to this many bytes; a longer text comes alone.
SLICE_BYTES = 1 << 20
SLICE_TEXTS = 4096

_BYTES = np.arange(256)
#: Everything but ASCII white space.
BETWEEN_SPACES = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: ASCII letters and digits, and all characters beyond ASCII.
LETTERS_AND_DIGITS = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])

_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64)[_LOWER] * np.uint64(2) + np.uint64(1)
_BASE = 0x5851F42D4C957F2D
_STEPS = np.random.default_rng(21).integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_KNOWN: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the hash base and of its inverse; tasks keep those for a slice."""
    if n > SLICE_BYTES + 1:
        return _powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)
    if not _KNOWN:
        _KNOWN.extend((_powers(_BASE, SLICE_BYTES + 1), _powers(pow(_BASE, -1, 2**64), SLICE_BYTES + 1)))
    return _KNOWN[0], _KNOWN[1]


@dataclass
class Words:
    """Words of consecutive texts: byte places in ``data``, hashes, and where each text's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # texts + 1 places in the arrays above

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``width`` words from each word on, and whether they lie in one text."""
        n = len(self.hashes)
        out = np.zeros(n, np.uint64)
        for k in range(width):
            out[: n - k] += self.hashes[k:] * _STEPS[k]
        left = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(n)
        return mix(out), left >= width

    def sequence_keys(self) -> np.ndarray:
        """A 64-bit name for each text's sequence of words; 0 for none."""
        place = np.arange(len(self.hashes)) - np.repeat(self.bounds[:-1], np.diff(self.bounds))
        sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(mix(self.hashes ^ mix(place.astype(np.uint64))), out=sums[1:])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def text(self, first: int, last: int) -> str:
        """Words first to last - 1 in lower case, with single spaces between."""
        pieces = (self.data[s:e] for s, e in zip(self.starts[first:last], self.ends[first:last], strict=True))
        return b" ".join(_LOWER[p].tobytes() for p in pieces).decode(errors="replace")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and the offsets of its texts; null is empty."""
    texts = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8), offsets


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of at most SLICE_TEXTS texts (first, last + 1), of at most ``most`` bytes or of one text."""
    first = 0
    while first < len(offsets) - 1:
        last = max(int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1, first + 1)
        last = min(last, first + SLICE_TEXTS)
        yield first, last
        first = last


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values; none crosses one of ``bounds``."""
    breaks = np.zeros(len(inside) + 1, bool)
    breaks[bounds] = True
    before, after = np.append(False, inside)[:-1], np.append(inside, False)[1:]
    return np.flatnonzero(inside & (~before | breaks[:-1])), np.flatnonzero(inside & (~after | breaks[1:])) + 1


def words(column: pa.Array, word_bytes: np.ndarray) -> Iterator[tuple[int, int, Words]]:
    """Split a column of texts: (first, last + 1, words of those texts), run by run."""
    data, offsets = text_bytes(column)
    for first, last in slices(offsets):
        part = data[offsets[first] : offsets[last]]
        at = offsets[first : last + 1] - offsets[first]
        starts, ends = runs(word_bytes[part], at)
        up, down = powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUES[part] * up[: len(part)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * down[starts])
        yield first, last, Words(part, starts, ends, hashes, np.searchsorted(starts, at))

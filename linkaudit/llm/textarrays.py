"""Texts as arrays of code points, so that words, lines and their fingerprints
come from a few array operations instead of a loop over every word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Characters of text handled at once; a longer text forms a chunk of its own.
CHUNK_CHARS = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def chunks(texts: Iterable[str | None], chars: int = CHUNK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """(index of the first text, texts) in runs of about ``chars`` characters.
    A null text counts as empty."""
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text or ""
        if run and size + len(text) > chars:
            yield first, run
            first, run, size = i, [], 0
        run.append(text)
        size += len(text) + 1
    if run:
        yield first, run


def _powers(direction: str, n: int) -> np.ndarray:
    if len(_POWERS[direction]) < n:
        factor = _BASE if direction == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n, CHUNK_CHARS * 5 // 4), factor, np.uint64)
        steps[0] = 1
        _POWERS[direction] = np.multiply.accumulate(steps)
    return _POWERS[direction][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


class Stretches:
    """Fingerprints of stretches of a sequence; equal stretches have equal
    fingerprints wherever they stand."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(mixed(values) * _powers("up", self.size), dtype=np.uint64)))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (self.sums[ends] - self.sums[starts]) * _powers("down", self.size + 1)[starts]
        return mixed(found + (ends - starts).astype(np.uint64))


class Texts:
    """Several texts end to end, each followed by one line feed."""

    def __init__(self, texts: list[str]):
        joined = "\n".join(texts) + "\n"
        self.codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        self._stretches = None

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit fingerprints of the characters from starts to ends."""
        if self._stretches is None:
            self._stretches = Stretches(self.codes.astype(np.uint64) + np.uint64(1))
        return self._stretches.between(starts, ends)

    def runs(self, size: int) -> np.ndarray:
        """64-bit fingerprints of all runs of ``size`` characters, as ``hashes`` gives them."""
        self.hashes(np.empty(0, np.int64), np.empty(0, np.int64))
        sums = self._stretches.sums
        n = max(len(sums) - size, 0)
        return mixed((sums[size:] - sums[:n]) * _powers("down", self._stretches.size + 1)[:n] + np.uint64(size))

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, that is, runs without ASCII white
        space, and the number of the first word of every text, the total last."""
        space = (self.codes == 32) | ((self.codes >= 9) & (self.codes <= 13))
        edges = np.flatnonzero(np.diff(np.concatenate(([True], space)).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        return starts, ends, np.append(np.searchsorted(starts, self.starts), len(starts))

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all lines, and the number of the first line of
        every text, the total last."""
        ends = np.flatnonzero(self.codes == 10)
        starts = np.concatenate(([0], ends[:-1] + 1))
        return starts, ends, np.append(np.searchsorted(starts, self.starts), len(starts))


def rolled(hashes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of every run of ``size`` neighbouring fingerprints."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    factors = _powers("up", size)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += hashes[k:k + n] * factors[k]
    return mixed(total)


def least(values: np.ndarray, size: int) -> np.ndarray:
    """The least value in every window of ``size``, by doubling."""
    reach = 1
    while reach * 2 <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (size - reach)], values[size - reach:])

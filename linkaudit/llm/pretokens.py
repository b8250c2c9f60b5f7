"""Splitting texts for byte-level byte-pair encoding.

The split pattern is

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Its matches follow from the classes of neighbouring characters, so they are
found for many texts at once with array operations.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from linkaudit.llm.textarrays import Texts, chunks

LETTER, NUMBER, SPACE, OTHER, BORDER = range(5)
_NO_CHARACTER = 0x110000
#: Characters split at once: their arrays fit into a processor's cache, which halves the time.
_CHARS = 100_000


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point; one more stands for a text's border."""
    table = np.full(_NO_CHARACTER + 1, OTHER, np.uint8)
    everything = "".join(map(chr, range(_NO_CHARACTER)))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", SPACE)):
        for match in regex.finditer(pattern, everything):
            table[match.start():match.end()] = kind
    table[_NO_CHARACTER] = BORDER
    return table


def split(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all matches of the pattern, and the number of the
    first match of every text, the total last."""
    codes = texts.codes.copy()
    codes[texts.ends] = _NO_CHARACTER
    kind = _classes()[codes]
    n = len(codes)
    first = np.ones(n, bool)
    first[1:] = kind[1:] != kind[:-1]
    # The last white-space character before other text stands alone; a blank joins what follows.
    following = np.append(kind[1:], BORDER)
    last_space = np.flatnonzero((kind == SPACE) & (following != SPACE) & (following != BORDER))
    first[last_space] = True
    joins = last_space[codes[last_space] == 32]
    first[joins + 1] = False
    # An apostrophe on its own, not joined to a blank, takes the endings below from the letters after it.
    mark = np.flatnonzero((codes == ord("'")) & first & (following == LETTER))
    if len(mark):
        one, two = codes[mark + 1], codes[np.minimum(mark + 2, n - 1)]
        taken = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, 0)
        taken[((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))] = 2
        mark, taken = mark[taken > 0], taken[taken > 0]
        first[mark + 1] = False
        rest = mark + 1 + taken
        first[rest[kind[rest] == LETTER]] = True
    starts = np.flatnonzero(first)
    ends = np.append(starts[1:], n)
    real = kind[starts] != BORDER
    starts, ends = starts[real], ends[real]
    return starts, ends, np.append(np.searchsorted(starts, texts.starts), len(starts))


def distinct(texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct matches in all texts, most frequent first, equally frequent
    ones in alphabetical order, in which they compress well; the texts as one
    sequence of numbers into that list; matches per text."""
    joined, places, hashes, numbers, counts = [], [], [], [], []
    for _, run in chunks(texts, _CHARS):
        block = Texts(run)
        starts, ends, first = split(block)
        number, own = pd.factorize(block.hashes(starts, ends))
        at = np.empty(len(own), np.int64)
        at[number[::-1]] = np.arange(len(number) - 1, -1, -1)
        joined.append("\n".join(run))
        places.append(np.stack([np.full(len(at), len(places)), starts[at], ends[at]]))
        hashes.append(own)
        numbers.append(number)
        counts.append(np.diff(first))
    if not hashes:
        return [], np.empty(0, np.uint32), np.empty(0, np.int64)
    merged, every = pd.factorize(np.concatenate(hashes))
    at = np.empty(len(every), np.int64)
    at[merged] = np.arange(len(merged))
    merged = merged.astype(np.uint32)
    base = np.cumsum([0] + [len(h) for h in hashes])
    sequence = np.concatenate([merged[b:b + len(h)][n] for b, h, n in zip(base, hashes, numbers)])
    words = [joined[k][a:b] for k, a, b in np.concatenate(places, axis=1)[:, at].T.tolist()]
    often = np.bincount(sequence, minlength=len(at))
    order = pc.sort_indices(pa.array(words, pa.large_string())).to_numpy().astype(np.int64)
    order = order[np.argsort(-often[order], kind="stable")]
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    return [words[i] for i in order.tolist()], rank[sequence], np.concatenate(counts)


def expand(sequence: np.ndarray, lengths: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Replace every number of ``sequence`` by its run of ``values``; the run
    of number i has ``lengths[i]`` values and follows that of i - 1."""
    begins = np.cumsum(lengths) - lengths
    size = lengths[sequence]
    ends = np.cumsum(size)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(begins[sequence] - (ends - size), size)]


def letters(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all runs of letters, and the number of the first run
    of every text, the total last."""
    edges = np.flatnonzero(np.diff((_classes()[texts.codes] == LETTER).astype(np.int8), prepend=0))
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, np.append(np.searchsorted(starts, texts.starts), len(starts))

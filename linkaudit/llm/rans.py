"""Static range asymmetric numeral system over many interleaved lanes.

All blocks share one frequency table.  The symbols of a block are dealt to
``LANES`` lanes in turn, and each lane has a state of its own, so one array
operation advances all lanes by a symbol.  A block keeps checkpoints (position
in the stream and all states), from which decoding can start in the middle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANES = 512
#: Frequencies add up to 2 ** SCALE_BITS.
SCALE_BITS = 20
#: Rows of ``LANES`` symbols between two checkpoints.
CHECKPOINT_ROWS = 256
_LOW = 1 << 31


@dataclass(frozen=True)
class Frequencies:
    """Shared table: scaled frequency and first slot of every symbol."""

    counts: np.ndarray
    starts: np.ndarray
    slots: np.ndarray


def scaled(counts: np.ndarray) -> Frequencies:
    """Scale symbol counts to the fixed total; every symbol keeps at least one
    slot, so that symbols without a count can be encoded too."""
    counts = np.asarray(counts, np.float64)
    total = 1 << SCALE_BITS
    free = total - len(counts)
    if free < 0:
        raise ValueError(f"{len(counts)} symbols need more than {total} slots")
    share = np.floor(counts * (free / max(counts.sum(), 1.0))).astype(np.int64)
    share[int(np.argmax(counts))] += free - int(share.sum())
    share += 1
    starts = np.cumsum(share) - share
    return Frequencies(share.astype(np.uint64), starts.astype(np.uint64),
                       np.repeat(np.arange(len(share), dtype=np.uint32), share))


def encode(symbols: np.ndarray, table: Frequencies) -> tuple[bytes, bytes]:
    """(stream, checkpoints) of a block.  Symbols are taken from the last to
    the first, so that decoding runs forward."""
    rows = -(-len(symbols) // LANES)
    state = np.full(LANES, _LOW, np.uint64)
    shift, total = np.uint64(32), np.uint64(1 << SCALE_BITS)
    parts, written, marks = [], 0, []
    for first in range((rows - 1) // CHECKPOINT_ROWS * CHECKPOINT_ROWS, -1, -CHECKPOINT_ROWS):
        last = min(first + CHECKPOINT_ROWS, rows)
        marks.append((last, written, state.copy()))
        own = symbols[first * LANES:last * LANES]
        # A symbol with all slots leaves a state as it is; such ones fill the last row.
        count, start = np.full((last - first) * LANES, total), np.zeros((last - first) * LANES, np.uint64)
        count[:len(own)], start[:len(own)] = table.counts[own], table.starts[own]
        count, start = count.reshape(-1, LANES), start.reshape(-1, LANES)
        limit, rest = count << np.uint64(63 - SCALE_BITS), total - count
        full, low = np.empty(count.shape, bool), np.empty(count.shape, "<u4")
        for row in range(last - first - 1, -1, -1):
            low[row] = state
            np.greater_equal(state, limit[row], out=full[row])
            state >>= full[row] * shift
            state += state // count[row] * rest[row] + start[row]
        parts.append(low[full])
        written += len(parts[-1])
    marks.append((0, written, state))
    stream = np.concatenate(parts[::-1]) if parts else np.empty(0, "<u4")
    # Positions count from the front of the finished stream.
    kept = [np.concatenate(([np.uint64(row), np.uint64(written - at)], states)) for row, at, states in marks[::-1]]
    return stream.tobytes(), np.concatenate(kept).astype("<u8").tobytes()


def decode(stream: bytes, checkpoints: bytes, n: int, table: Frequencies, first: int = 0,
           last: int | None = None) -> np.ndarray:
    """Symbols ``first`` to ``last`` (exclusive, at most ``n``) of a block,
    starting at the nearest checkpoint before them and at all further ones at
    the same time."""
    last = n if last is None else min(last, n)
    if first >= last:
        return np.empty(0, np.uint32)
    # All values stay below 2 ** 63, and signed ones serve as indices without a copy.
    marks = np.frombuffer(checkpoints, "<i8").reshape(-1, LANES + 2)
    rows = -(-last // LANES)
    marks = marks[np.searchsorted(marks[:, 0], first // LANES, "right") - 1:np.searchsorted(marks[:, 0], rows)]
    # Only the last stretch may be shorter.  Lanes without a symbol in the last row may read past the stream.
    lengths = np.diff(marks[:, 0], append=rows).tolist()
    words = np.append(np.frombuffer(stream, "<u4"), np.zeros(LANES, "<u4"))
    counts, starts = table.counts.view(np.int64), table.starts.view(np.int64)
    at, states = marks[:, 1].copy(), marks[:, 2:].copy()
    found = np.empty((len(marks), lengths[0], LANES), np.uint32)
    for row in range(lengths[0]):
        active = len(marks) - (row >= lengths[-1])
        x = states[:active].reshape(-1)
        slot = x & (1 << SCALE_BITS) - 1
        symbol = table.slots.take(slot)
        found[:active, row] = symbol.reshape(active, LANES)
        x >>= SCALE_BITS
        x *= counts.take(symbol)
        x += slot - starts.take(symbol)
        low = np.flatnonzero(x < _LOW)
        ends = np.searchsorted(low, np.arange(1, active + 1) * LANES)
        taken = np.diff(ends, prepend=0)
        x[low] = x[low] << 32 | words[np.arange(len(low)) + np.repeat(at[:active] - ends + taken, taken)]
        at[:active] += taken
    begin = int(marks[0, 0]) * LANES
    return found.reshape(-1)[first - begin:last - begin]

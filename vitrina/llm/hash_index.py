"""A minimal perfect hash over 64-bit keys, as plain numpy arrays.

Each level spreads the keys left over a bit array; keys that land alone take their bit, the others
go on to the next level.  The number of set bits before a key's bit is its place among all keys.
The structure needs about three bits a key and cannot tell members from strangers, so callers keep
a fingerprint per place.
"""

from __future__ import annotations

import numpy as np

# Slots per remaining key.  More slots settle more keys per level and cost more bits.
SPREAD = 2


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where ``keys`` fall among ``size`` slots on this level."""
    mixed = keys ^ np.uint64((0x9E3779B97F4A7C15 * (level + 1)) % 2**64)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)


class PerfectHash:
    """Maps every one of ``keys`` (distinct uint64) to its own place in 0..len(keys)-1."""

    def __init__(self, keys: np.ndarray):
        self.levels, done = [], 0
        while len(keys):
            size = SPREAD * len(keys) + 1
            slots = _slots(keys, len(self.levels), size)
            alone = np.bincount(slots.astype(np.int64), minlength=size) == 1
            before = np.cumsum(alone) - alone + done
            self.levels.append((np.packbits(alone), before[::8].astype(np.int64), size))
            settled = alone[slots]
            done += int(settled.sum())
            keys = keys[~settled]

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; any place, or -1, for keys that were not indexed."""
        out = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, (bits, before, size) in enumerate(self.levels):
            slots = _slots(keys[left], level, size).astype(np.int64)
            byte, bit = bits[slots >> 3], slots & 7
            found = (byte >> (7 - bit)) & 1 == 1
            earlier = np.bitwise_count(byte >> (8 - bit).astype(np.uint8))
            out[left[found]] = (before[slots >> 3] + earlier)[found]
            left = left[~found]
        return out

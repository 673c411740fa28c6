"""Binary fuse filters: static sets of 64-bit keys in about nine bits a key.

Each key has one slot in each of three neighbouring segments of a byte table; the three bytes
combine to the key's check byte. A key of the set is always found, any other one with a
chance of 1 in 256.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

C1, C2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    keys = keys + np.uint64(seed * 0x9E3779B97F4A7C15 % 2 ** 64)
    keys = (keys ^ keys >> np.uint64(33)) * C1
    keys = (keys ^ keys >> np.uint64(33)) * C2
    return keys ^ keys >> np.uint64(33)


@dataclass
class FuseFilter:
    seed: int
    segment: int
    table: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """The filter of distinct uint64 ``keys``."""
        size = len(keys)
        segment = 1 << max(2, int(np.log(max(size, 2)) / np.log(3.33) + 2.25))
        slots = size * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(size, 2))) + 32
        segments = max(1, -(-int(slots) // segment) - 2)
        for seed in range(1, 1000):
            made = cls(seed, segment, np.zeros((segments + 2) * segment, np.uint8))
            if made._fill(keys):
                return made
        raise ValueError("the keys are not distinct")

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The three slots of each key, and its check byte."""
        mixed = _mixed(keys, self.seed)
        first = (mixed >> np.uint64(32)) * np.uint64(len(self.table) - 2 * self.segment) >> np.uint64(32)
        inner = np.uint64(self.segment - 1)
        second = first + np.uint64(self.segment) ^ mixed >> np.uint64(18) & inner
        third = first + np.uint64(2 * self.segment) ^ mixed & inner
        return np.stack([first, second, third]).astype(np.int64), _mixed(keys, self.seed + 1000).astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Take away, round by round, all keys that are alone in a slot; fill the slots in reverse."""
        places, checks = self._places(keys)
        numbers = np.arange(len(keys))
        held, mixed = np.zeros(len(self.table), np.int64), np.zeros(len(self.table), np.int64)
        for row in places:
            np.add.at(held, row, 1)
            np.bitwise_xor.at(mixed, row, numbers)
        rounds, left = [], len(keys)
        alone = np.flatnonzero(held == 1)
        while len(alone):
            gone, at = np.unique(mixed[alone], return_index=True)
            rounds.append((gone, alone[at]))
            left -= len(gone)
            for row in places[:, gone]:
                np.subtract.at(held, row, 1)
                np.bitwise_xor.at(mixed, row, gone)
            touched = np.unique(places[:, gone])
            alone = touched[held[touched] == 1]
        for gone, slots in reversed(rounds):
            self.table[slots] = 0
            self.table[slots] = checks[gone] ^ np.bitwise_xor.reduce(self.table[places[:, gone]], axis=0)
        return not left

    def has(self, keys: np.ndarray) -> np.ndarray:
        """For each uint64 key, whether it may be in the set."""
        places, checks = self._places(keys)
        return np.bitwise_xor.reduce(self.table[places], axis=0) == checks

"""Trees of token bitmaps that rule out pairs of sets by their greatest possible overlap."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BITS = 2048


def bitmap(hashes: np.ndarray) -> bytes:
    """A bit for each hash; several hashes may share one."""
    bits = np.zeros(BITS, np.uint8)
    bits[hashes % np.uint64(BITS)] = 1
    return np.packbits(bits).tobytes()


@dataclass
class Level:
    """Nodes of one height: bitmaps joined by OR, sizes from least to most, and the one group of all members, or -1.

    hidden is the most tokens of a member that share their bit with another.
    """

    bits: np.ndarray
    least: np.ndarray
    most: np.ndarray
    hidden: np.ndarray
    group: np.ndarray


def build(bits: np.ndarray, sizes: np.ndarray, groups: np.ndarray, fan: int = 4) -> list[Level]:
    """Levels from the members, in the given order, up to one root."""
    levels = [Level(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(1), groups)]
    while len((low := levels[-1]).least) > 1:
        at = np.arange(0, len(low.least), fan)
        same = np.minimum.reduceat(low.group, at) == np.maximum.reduceat(low.group, at)
        levels.append(Level(np.bitwise_or.reduceat(low.bits, at), np.minimum.reduceat(low.least, at),
                            np.maximum.reduceat(low.most, at), np.maximum.reduceat(low.hidden, at),
                            np.where(same, low.group[at], -1)))
    return levels


def _may_match(level: Level, a: np.ndarray, b: np.ndarray, share: float) -> np.ndarray:
    """Whether members of nodes a and b, of different groups, could have this share of their union in common."""
    common = np.bitwise_count(level.bits[a] & level.bits[b]).sum(1).astype(np.int64)
    overlap = np.minimum(np.minimum(level.hidden[a], level.hidden[b]) + common, np.minimum(level.most[a], level.most[b]))
    apart = (level.group[a] != level.group[b]) | (level.group[a] < 0)
    fits = (level.most[a] >= share * level.least[b]) & (level.most[b] >= share * level.least[a])
    return apart & fits & (overlap * (1 + share) + 1e-6 >= share * (level.least[a] + level.least[b]))


def candidate_pairs(levels: list[Level], share: float, fan: int = 4, block: int = 1 << 14):
    """Index pairs of members that may be similar, by a traversal of the tree against itself, in blocks."""
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        height, a, b = stack.pop()
        if len(a) > block:
            stack += [(height, a[:block], b[:block]), (height, a[block:], b[block:])]
            continue
        keep = _may_match(levels[height], a, b, share)
        a, b = a[keep], b[keep]
        if not height:
            keep = a < b
            yield a[keep], b[keep]
        elif len(a):
            child = np.arange(fan)
            a, b = ((x[:, None, None] * fan + y).repeat(fan, z).reshape(-1)
                    for x, y, z in ((a, child[None, :, None], 2), (b, child[None, None, :], 1)))
            keep = (a <= b) & (b < len(levels[height - 1].least))
            stack.append((height - 1, a[keep], b[keep]))

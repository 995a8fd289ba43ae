"""Sets of word shingles, and keys that similar sets share.

Two sets of at most ``m`` shingles whose Jaccard similarity is ``t`` or more differ
in ``d = 2 m (1 - t) / (1 + t)`` shingles at most.  If shingles are hashed into more
than ``d`` groups, one group at least is the same in both sets, and its digest
serves as a common key.  Unlike with random signatures, no similar pair is missed.

With ``g`` groups, ``g - d`` are the same in both.  A set can therefore do without its
``g - d - 1`` most common keys: one of the others is still a common key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from xxhash import xxh3_64_intdigest

#: Sizes in a class differ by this factor at most; it must exceed 1 / similarity.
CLASS_RATIO = 1.5
#: Odd multipliers that keep the places of words, and the classes of keys, apart.
MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD],
    dtype="u8",
)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(32))) * MULTIPLIERS[3]
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, words: int) -> np.ndarray:
    """The distinct runs of ``words`` words of a text, as sorted 64-bit digests.

    A-Z count as lower case.  A shorter text is one run; one without words has none.
    """
    split = (text or "").encode().lower().split()
    if not split:
        return np.zeros(0, dtype="u8")
    digests = np.fromiter(map(xxh3_64_intdigest, split), dtype="u8", count=len(split))
    width = min(words, len(split))
    runs = np.full(len(split) - width + 1, width, dtype="u8")
    for i in range(width):
        runs = mixed(runs * MULTIPLIERS[0] + digests[i : len(digests) - width + 1 + i])
    return np.unique(runs)


@dataclass(frozen=True)
class SizeClass:
    """How sets of up to ``largest`` shingles are grouped."""

    number: int
    largest: int
    groups: int
    spare: int  # groups beyond the least number
    few: int  # a group with fewer shingles says little


@lru_cache(maxsize=16)
def size_classes(percent: int) -> list[SizeClass]:
    """The classes for a similarity of ``percent``, up to sets of 2**40 shingles."""
    classes, largest = [], 1
    while largest < 1 << 40:
        differ = 2 * largest * (100 - percent) // (100 + percent)
        spare = differ // 8 + 1
        groups = differ + 1 + spare
        few = max(1, largest // groups // 3)
        classes.append(SizeClass(len(classes), largest, groups if differ else 0, spare, few))
        largest = max(largest + 1, int(largest * CLASS_RATIO))
    return classes


def shared_keys(runs: np.ndarray, percent: int) -> list[tuple[int, np.ndarray]]:
    """Keys of a set; two different sets as similar as ``percent`` share one at least.

    A pair is found in the class of its larger set, so a set also has keys of the
    next class if a similar set may lie there.  Each class has its keys with the number
    of them that can be left out, if all sets leave out those that most sets have.
    """
    found, n = [], len(runs)
    for c in size_classes(percent):
        if c.largest < n:
            continue
        if c.groups:
            # runs are sorted, so each group is a stretch of them
            group = ((runs >> np.uint64(32)) * np.uint64(c.groups)) >> np.uint64(32)
            ends = np.searchsorted(group, np.arange(c.groups + 1, dtype="u8"))
            sums = np.concatenate([np.zeros(1, dtype="u8"), np.cumsum(mixed(runs), dtype="u8")])
            counts = np.diff(ends)
            place = np.arange(c.groups, dtype="u8") + np.uint64(c.number << 48)
            keys = mixed(sums[ends[1:]] - sums[ends[:-1]] + mixed(place * MULTIPLIERS[1]))
            telling = counts >= c.few
            silent = c.groups - int(telling.sum())
            # the largest similar set of this class differs most
            differ = (n + min(c.largest, 100 * n // percent)) * (100 - percent) // (100 + percent)
            extra = max(0, c.groups - differ - silent - 1)
            found.append((extra, keys if silent > c.spare else keys[telling]))
        if 100 * n < percent * (c.largest + 1):
            break  # no similar set is larger than this class
    return found

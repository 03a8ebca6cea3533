"""Bin packing by minimum bin slack (Gupta and Ho, 1999), on a histogram of item lengths.

Each packing pattern is repeated while enough items remain, so runtime and plan size depend only on
the bin capacity, not on the number of items.
"""

from collections import Counter
from collections.abc import Iterator, Mapping


def plan_bins(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield ``(pattern, repeats)`` pairs that pack all items. A pattern maps length to item count.

    Each pattern starts with the longest remaining item, which would be the hardest to place later.
    """
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"Lengths must lie between 1 and {capacity}")
    remaining = +Counter(dict(sorted(counts.items(), reverse=True)))
    while remaining:
        longest = next(iter(remaining))
        pattern = find_best_fill(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        remaining -= {length: count * repeats for length, count in pattern.items()}
        yield pattern, repeats


def find_best_fill(counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the items whose total length is closest to ``capacity`` without exceeding it.

    ``reachable`` is a subset-sum bitset: bit ``s`` is set if some of the items so far sum to ``s``.
    Lengths are tried in the given order, and the rest are left unused once an exact fit is found.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in counts.items():
        if reachable >> capacity:
            break
        if usable := min(count, capacity // length):
            history.append((length, reachable))
            step = 1
            while usable:
                num_items = min(step, usable)
                reachable |= (reachable << num_items * length) & capacity_mask
                usable, step = usable - num_items, 2 * step

    pattern = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            pattern[length] += 1
            total -= length
    return pattern

"""Bin packing of many items by bin completion (a branch-and-bound search).

Items matter only by length, so the search works on counts by length: at most
one entry for each length up to the capacity, whatever the number of items.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class Filling:
    """``times`` bins that each hold ``copies`` items of each length."""

    times: int
    copies: tuple[tuple[int, int], ...]


class _Remaining:
    """Counts of the lengths that are still to be packed, in sorted order."""

    def __init__(self, counts: dict[int, int]):
        self.counts = {length: n for length, n in counts.items() if n > 0}
        self.lengths = sorted(self.counts)
        self.total = sum(length * n for length, n in self.counts.items())

    def change(self, filling: Filling, sign: int) -> None:
        for length, n in filling.copies:
            left = self.counts.get(length, 0) + sign * n * filling.times
            if left and length not in self.counts:
                insort(self.lengths, length)
            if left:
                self.counts[length] = left
            else:
                del self.counts[length]
                self.lengths.pop(bisect_right(self.lengths, length) - 1)
            self.total += sign * length * n * filling.times


def fillings(rest: _Remaining, capacity: int) -> Iterator[Filling]:
    """All ways to fill the bin of the largest remaining item, least waste first.

    ``sums[i]`` has a bit for every total that the ``i`` shortest lengths can
    make, so only branches that end in a filling are entered.  Long items are
    taken first, which keeps the short ones for later bins.  A filling comes for
    as many bins as the counts allow, then for one.
    """
    largest = rest.lengths[-1]
    room = capacity - largest
    usable = rest.lengths[:bisect_right(rest.lengths, room)]
    all_sums = (1 << (room + 1)) - 1
    have = [min(rest.counts[length] - (length == largest), room // length) for length in usable]
    sums = [1]
    for length, n in zip(usable, have, strict=True):
        reached, step = sums[-1], 1
        while n > 0:
            taken = min(step, n)
            reached |= (reached << (taken * length)) & all_sums
            n, step = n - taken, 2 * step
        sums.append(reached)

    def extend(left: int, at: int, chosen: dict[int, int]) -> Iterator[dict[int, int]]:
        at = min(at, bisect_right(usable, left))
        if not left:
            yield chosen
            return
        while at and sums[at] >> left & 1:
            length, at = usable[at - 1], at - 1
            for n in range(min(have[at], left // length), 0, -1):
                if sums[at] >> (left - n * length) & 1:
                    yield from extend(left - n * length, at, {**chosen, length: chosen.get(length, 0) + n})

    for total in range(room, -1, -1):
        if sums[-1] >> total & 1:
            for chosen in extend(total, len(usable), {largest: 1}):
                copies = tuple(chosen.items())
                times = min(rest.counts[length] // n for length, n in copies)
                yield Filling(times, copies)
                if times > 1:
                    yield Filling(1, copies)


def dominated(filling: Filling, rest: _Remaining, waste: int) -> bool:
    """Whether one item left over could take the place of smaller ones, or of
    nothing, in the bin.  The bin is then at least as full and what it gives back
    is easier to pack, so the filling need not be tried."""
    largest = rest.lengths[-1]
    chosen = dict(filling.copies)
    some, several = 1, 0  # totals of any items beside the largest one, and of two or more
    for length, n in chosen.items():
        for _ in range(n - (length == largest)):
            several |= (several | some & ~1) << length
            some |= some << length
    spare = sum(1 << length for length in rest.lengths if rest.counts[length] > chosen.get(length, 0))
    return bool(several & spare) or any(some << more & spare for more in range(1, waste + 1))


def least_bins(counts: dict[int, int], capacity: int) -> int:
    """A lower bound on the number of bins (Martello and Toth's L2).

    For each threshold, items too large to share a bin with any item of at
    least the threshold stand alone, and the room that other large items leave
    must hold the medium ones.
    """
    most = 0
    items = sorted(counts.items())
    for least in {0, *(length for length, _ in items if 2 * length <= capacity)}:
        alone = sum(n for length, n in items if length > capacity - least)
        large = [(length, n) for length, n in items if capacity < 2 * length and length <= capacity - least]
        medium = sum(length * n for length, n in items if least <= length and 2 * length <= capacity)
        room = sum((capacity - length) * n for length, n in large)
        most = max(most, alone + sum(n for _, n in large) + max(0, -(-(medium - room) // capacity)))
    return most


def complete_bins(counts: dict[int, int], capacity: int, nodes: int = 4_000) -> list[Filling]:
    """Pack ``counts`` (items by length) into as few bins as the search finds.

    Each node completes the bin of the largest remaining item with one of its
    undominated fillings.  The first descent is a best-fit packing and becomes
    the incumbent; later branches are pruned when they waste more than a better
    packing could.  The search ends at the lower bound, when nothing is left to
    try (the packing is then the best there is) or after ``nodes`` fillings; the
    incumbent always packs every item.
    """
    if any(not 0 < length <= capacity for length, n in counts.items() if n):
        raise ValueError("lengths must lie between 1 and the capacity")
    rest = _Remaining(counts)
    lower = least_bins(rest.counts, capacity)
    best: list[Filling] | None = None
    best_bins, used, seen = 0, 0, 0
    path: list[Filling] = []
    branches = [fillings(rest, capacity)] if rest.lengths else []
    while branches:
        if len(path) == len(branches):  # back from a deeper node: undo its filling
            used -= path[-1].times
            rest.change(path.pop(), 1)
        if best is not None and (best_bins == lower or seen >= nodes):
            break
        step = next(branches[-1], None)
        waste = 0 if step is None else capacity - sum(length * n for length, n in step.copies)
        if step is None or best is not None and waste > (best_bins - 1 - used) * capacity - rest.total:
            branches.pop()  # later fillings waste no less
            continue
        seen += 1
        if best is not None and dominated(step, rest, waste):
            continue
        path.append(step)
        rest.change(step, -1)
        used += step.times
        if best is not None and used - (-rest.total // capacity) >= best_bins:
            continue
        if rest.lengths:
            branches.append(fillings(rest, capacity))
        else:
            best, best_bins = list(path), used
    return best or []

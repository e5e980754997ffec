"""Packs counted lengths into bins by linear grouping and best fit.

The input is a histogram, so the plan's cost depends on the bin size and not on
the number of items.  Long items are cut into groups of equal count and rounded
up to their group's longest.  With so few sizes, the fullest combinations of
them can be chosen and used as often as the counts allow.  The actual items then
take the places of the rounded ones, and short items fill what room is left,
each in the fullest bin that still takes it.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict

import numpy as np

#: ``count`` items of ``length``, from rank ``rank`` on, start at ``offset`` in bins ``bin``, ``bin + 1``, ...
PLACE = np.dtype([("length", "i8"), ("rank", "i8"), ("count", "i8"), ("bin", "i8"), ("offset", "i8")])


def _groups(counts: dict[int, int], groups: int) -> tuple[dict[int, int], dict[int, list[list[int]]]]:
    """Rounded sizes with their demand, and the runs ``[length, rank, count]`` behind each."""
    total, seen = sum(counts.values()), 0
    runs: dict[int, list[list[int]]] = defaultdict(list)
    tops: dict[int, int] = {}
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            group = seen * groups // total
            take = min(left, -(-(group + 1) * total // groups) - seen)
            runs[tops.setdefault(group, length)].append([length, rank, take])
            rank, left, seen = rank + take, left - take, seen + take
    return {size: sum(r[2] for r in own) for size, own in runs.items()}, runs


def _fullest(demand: dict[int, int], room: int) -> Counter:
    """The combination of the sizes in demand that fills ``room`` best, by dynamic programming."""
    reach = np.full(room + 1, -1, np.int64)  # the size that completes each sum
    reach[0] = 0
    for size in sorted((s for s, n in demand.items() if n and s <= room), reverse=True):
        for _ in range(min(demand[size], room // size)):
            new = (reach[size:] < 0) & (reach[:-size] >= 0)
            if not new.any():
                break
            reach[size:][new] = size
    chosen, at = Counter(), int(np.flatnonzero(reach >= 0)[-1])
    while at:
        chosen[int(reach[at])] += 1
        at -= int(reach[at])
    return chosen


def plan_bins(counts: dict[int, int], size: int, groups: int = 1024, short: float = 1 / 8) -> np.ndarray:
    """Places for all items of a histogram ``length -> count``, no length above ``size``."""
    places: list[tuple[int, int, int, int, int]] = []
    demand, runs = _groups({n: c for n, c in counts.items() if c and n > size * short}, groups)
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free room -> first bin and count
    bins = 0
    while any(demand.values()):
        first = max(s for s, n in demand.items() if n)
        demand[first] -= 1
        chosen = _fullest(demand, size - first)
        demand[first] += 1
        chosen[first] += 1
        times = min(demand[s] // k for s, k in chosen.items())
        slots = list(chosen.elements())
        for s, k in chosen.items():
            demand[s] -= k * times
        while times:  # bins that are alike down to the actual lengths
            again = min([times, *(max(1, runs[s][0][2] // k) for s, k in chosen.items())])
            offset = 0
            for s in slots:
                run = runs[s][0]
                places.append((run[0], run[1], again, bins, offset))
                offset += run[0]
                run[1], run[2] = run[1] + again, run[2] - again
                if not run[2]:
                    runs[s].pop(0)
            rooms[size - offset].append((bins, again))
            bins, times = bins + again, times - again
    return _fill(places, rooms, {n: c for n, c in counts.items() if c and n <= size * short}, size, bins)


def _fill(places: list, rooms: dict, short: dict[int, int], size: int, bins: int) -> np.ndarray:
    """Puts short items, longest first, into the fullest bins that take them."""
    free = list(rooms)
    for length in sorted(short, reverse=True):
        rank, left = 0, short[length]
        fitting = sorted(r for r in free if r >= length)
        heapq.heapify(fitting)
        while left:
            room = heapq.heappop(fitting) if fitting else size
            if not rooms[room]:
                if room < size or fitting:
                    continue
                each = size // length
                new = -(-left // each)
                rooms[size].append((bins, new))
                bins += new
            first, count = rooms[room].pop()
            if rooms[room]:
                heapq.heappush(fitting, room)
            each = min(room // length, left)
            used = min(count, left // each)
            for i in range(each):
                places.append((length, rank, used, first, size - room + i * length))
                rank += used
            left -= each * used
            rooms[room - each * length].append((first, used))
            if used < count:
                rooms[room].append((first + used, count - used))
                heapq.heappush(fitting, room)
        free = [r for r, own in rooms.items() if own]
    return np.sort(np.array(places, PLACE), order=["length", "rank"])

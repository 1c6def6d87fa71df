"""Non-recursive suffix array construction by Lyndon grouping (Baier, CPM 2016).

Phase one groups suffixes by their longest Lyndon prefix, processing groups in descending order.
Each member's prefix is appended to that of its previous smaller suffix, which then moves to the end
of its own group. Phase two processes groups in ascending order and sorts each one by the ranks of
the suffixes that follow the common prefix, which are already known at that point.

Adjacent independent groups are processed as one *batch* so that the work can be vectorized with
NumPy. The result is the same as processing them sequentially.
"""

from __future__ import annotations

import numpy as np

from dimkeep.llm.arrays import lengths_to_offsets, run_lengths, run_starts

# The search for the next batch scans twice as many suffixes as the previous batch held, plus this many.
_LOOK_AHEAD = 128


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data``, in lexicographic suffix order."""
    groups = _LyndonGroups(data)
    stop, lookahead = len(data) + 1, _LOOK_AHEAD
    while stop > 1:
        batch = groups.highest_independent(stop, lookahead)
        groups.hand_over(batch)
        stop = stop - len(batch)
        lookahead = 2 * len(batch) + _LOOK_AHEAD
    return groups.emit_in_order()[1:]


class _LyndonGroups:
    """Suffixes stored in ``order`` and grouped by Lyndon prefix. A group's id is the index of its first slot.

    The prefixes of the unprocessed suffixes partition the text. ``before`` and ``after`` form a doubly
    linked list of those suffixes in text order. The empty suffix sorts first and is the sentinel at both ends.
    """

    def __init__(self, data: np.ndarray) -> None:
        symbols = np.append(data.astype(np.uint16) + 1, np.uint16(0))
        bounds = lengths_to_offsets(np.bincount(symbols))
        positions = np.arange(len(symbols), dtype=np.int32)
        self.order = np.argsort(symbols, kind="stable")
        self.slot = np.empty_like(positions)
        self.slot[self.order] = positions
        self.group = bounds.astype(np.int32)[symbols]
        self.group_end = np.repeat(bounds[1:].astype(np.int32), np.diff(bounds))
        self.before = np.roll(positions, 1)
        self.after = np.roll(positions, -1)
        self.n_repeats = np.zeros_like(positions)

    def highest_independent(self, stop: int, lookahead: int) -> np.ndarray:
        """Return the members of the highest groups below slot ``stop``, with no two groups adjacent in the text."""
        start = self.group[self.order[max(stop - lookahead, 1)]]
        if self.group_end[start] < stop:
            start = self.group_end[start]
        members = self.order[start:stop]
        group_ids = self.group[members]
        prev_group_ids = self.group.take(self.before[members])
        max_blocked_group = np.minimum(group_ids, prev_group_ids).max(
            where=group_ids != prev_group_ids, initial=0
        )
        return np.sort(members[group_ids.searchsorted(max_blocked_group, "right") :])

    def hand_over(self, members: np.ndarray) -> None:
        """Append each member's finalized prefix to the prefix of its previous smaller suffix."""
        group_ids = self.group[members]
        predecessors = self.before[members].astype(np.intp)
        # Adjacent members in a run share the same prefix, and all point to the suffix preceding the run.
        starts = (self.group[predecessors] != group_ids).nonzero()[0]
        lengths = run_lengths(starts, len(members))
        ends = starts + lengths - 1
        prev_smaller = predecessors[starts]
        successors = self.after[members[ends]]
        self.n_repeats[members] = ends.repeat(lengths) - np.arange(len(members))
        self.after[members] = successors.repeat(lengths)
        self.after[prev_smaller], self.before[successors] = successors, prev_smaller
        self._split_off(prev_smaller, group_ids[starts] + lengths - 1)

    def _split_off(self, suffixes: np.ndarray, prefix_ranks: np.ndarray) -> None:
        """Move suffixes to the end of their groups, creating one new group per appended prefix rank."""
        keys = self.group[suffixes].astype(np.int64) << 32 | prefix_ranks
        sort_order = keys.argsort()
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        old_group_ids = keys >> 32
        starts = run_starts(old_group_ids)
        n_moved = run_lengths(starts, len(suffixes))
        new_ends = self.group_end[old_group_ids[starts]] - n_moved
        self.group_end[old_group_ids[starts]] = new_ends
        target_slots = (new_ends - starts).repeat(n_moved) + np.arange(len(suffixes))

        source_slots = self.slot[suffixes].astype(np.intp)
        self.order[source_slots] = -1
        displaced = self.order[target_slots]
        displaced = displaced[displaced >= 0]
        free_slots = source_slots[source_slots < new_ends.repeat(n_moved)]
        self.order[free_slots], self.slot[displaced] = displaced, free_slots
        self.order[target_slots], self.slot[suffixes] = suffixes, target_slots

        starts = run_starts(keys)
        new_group_ids = target_slots[starts]
        sizes = run_lengths(starts, len(suffixes))
        self.group[suffixes] = new_group_ids.repeat(sizes)
        self.group_end[new_group_ids] = new_group_ids + sizes

    def emit_in_order(self) -> np.ndarray:
        """Sort each group by ascending prefix repeat count, then by the rank of the suffix after the repeats."""
        rank, slots = self.slot, self._tied_slots()
        members = self.order[slots]
        group_ids = self.group[members]
        successors = self.after[members]
        rank[members] = -1
        start, lookahead = 0, _LOOK_AHEAD
        while start < len(slots):
            first_group_end = (
                start + self.group_end[group_ids[start]] - group_ids[start]
            )
            successor_ranks = rank.take(
                successors[start : max(start + lookahead, first_group_end)]
            )
            first_unranked = successor_ranks.argmin()
            stop = start + (
                first_unranked
                if successor_ranks[first_unranked] < 0
                else len(successor_ranks)
            )
            if stop < len(slots):
                stop -= slots[stop] - group_ids[stop]
            batch = members[start:stop]
            batch_slots = slots[start:stop]
            keys = (group_ids[start:stop] + self.n_repeats[batch]).astype(
                np.int64
            ) << 32 | successor_ranks[: stop - start]
            batch = batch[keys.argsort()]
            self.order[batch_slots], rank[batch] = batch, batch_slots
            start = stop
            lookahead = 2 * len(batch) + _LOOK_AHEAD
        return self.order

    def _tied_slots(self) -> np.ndarray:
        group_ids = self.group[self.order]
        return np.flatnonzero(self.group_end[group_ids] - group_ids > 1)

"""Vectorised geometry for one batch or one cell of points inside a task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_QUERY_BATCH_SIZE = 1024
_VISIT_BATCH_SIZE = 1 << 15


def as_matrix(batch: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    return np.column_stack([np.asarray(batch[name], dtype=float) for name in columns])


def squared_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances along the last axis, added in column order so that ties are exact."""
    return sum(
        (left[..., axis] - right[..., axis]) ** 2 for axis in range(left.shape[-1])
    )


class KDTree(NamedTuple):
    """Nested boxes that divide space, one array element per box.

    A box is cut along ``axis`` into the boxes ``child`` and ``child + 1``, or is a cell if
    ``child`` is 0.
    """

    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    lower: np.ndarray
    upper: np.ndarray

    @classmethod
    def fit(
        cls, points: np.ndarray, capacity: int, fewest: int = 1, tight: bool = False
    ) -> KDTree:
        """Cut at medians until no cell holds more than ``capacity`` of the points.

        If the points are only a sample, the boxes must tile all of space; if they are complete,
        ``tight`` shrinks each box onto its points.
        """
        everywhere = np.full(points.shape[1], np.inf)
        pending = [(points, -everywhere, everywhere)]
        nodes = []
        for number, (members, lower, upper) in enumerate(pending):
            pending[number] = None
            least = members.min(axis=0)
            most = members.max(axis=0)
            split = (
                _find_median_split(members, most - least, fewest)
                if len(members) > capacity
                else None
            )
            box = (least, most) if tight else (lower, upper)
            if split is None:
                nodes.append((0, 0.0, 0, *box))
                continue
            axis, cut = split
            nodes.append((axis, cut, len(pending), *box))
            below = members[:, axis] < cut
            on_axis = np.arange(len(lower)) == axis
            pending.append((members[below], lower, np.where(on_axis, cut, upper)))
            pending.append((members[~below], np.where(on_axis, cut, lower), upper))
        return cls(*map(np.array, zip(*nodes)))

    def refined(self, divisions: Mapping[int, KDTree]) -> KDTree:
        """These cells, some of them cut further by a division that was fitted to all of space."""
        nodes = KDTree(*map(np.copy, self))
        parts = []
        size = len(self.child)
        for cell, inner in sorted(divisions.items()):
            child = np.where(inner.child > 0, inner.child + size - 1, 0)
            lower = np.maximum(inner.lower, self.lower[cell])
            upper = np.minimum(inner.upper, self.upper[cell])
            grafted = (inner.axis, inner.cut, child, lower, upper)
            for column, values in zip(nodes, grafted):
                column[cell] = values[0]
            parts.append([values[1:] for values in grafted])
            size += len(child) - 1
        return KDTree(*map(np.concatenate, zip(nodes, *parts)))

    def home(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        cell = np.zeros(len(points), dtype=np.int64)
        while (rows := np.flatnonzero(self.child[cell])).size:
            at = cell[rows]
            cell[rows] = self.child[at] + (points[rows, self.axis[at]] >= self.cut[at])
        return cell

    def clearance2(self, points: np.ndarray, cell: np.ndarray) -> np.ndarray:
        """The squared distance from each point to the nearest wall of its cell."""
        return (
            np.minimum(points - self.lower[cell], self.upper[cell] - points).min(axis=1)
            ** 2
        )

    def reach(
        self, points: np.ndarray, radius2: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """All (point, cell) pairs, in point order, where the cell is within the point's radius."""
        rows = np.arange(len(points))
        cell = np.zeros(len(points), dtype=np.int64)
        found = [(rows[:0], cell[:0])]
        while rows.size:
            at = points[rows]
            closest = np.clip(at, self.lower[cell], self.upper[cell])
            near = squared_distance(at, closest) <= radius2[rows]
            final = near & (self.child[cell] == 0)
            divided = near & (self.child[cell] > 0)
            found.append((rows[final], cell[final]))
            rows = rows[divided].repeat(2)
            cell = (self.child[cell[divided], None] + (0, 1)).ravel()
        rows, cell = map(np.concatenate, zip(*found))
        order = rows.argsort(kind="stable")
        return rows[order], cell[order]


def _find_median_split(
    points: np.ndarray, extent: np.ndarray, fewest: int
) -> tuple[int, float] | None:
    """The most even cut of the widest axis that leaves ``fewest`` points on both sides."""
    for axis in np.argsort(-extent):
        values = np.sort(points[:, axis])
        middle = values[len(values) // 2]
        sides = values.searchsorted(middle, "left"), values.searchsorted(
            middle, "right"
        )
        below = min(sides, key=lambda side: abs(2 * side - len(values)))
        if fewest <= below <= len(values) - fewest:
            return axis, values[below]
    return None


def find_nearest_neighbours(
    points: np.ndarray, queries: np.ndarray, k: int, radius2: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest points within each query's radius; earlier points win ties.

    Returns query positions, point positions and squared distances, by query and then nearness.
    """
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if not len(points) or not len(queries):
        return found[0]
    width = min(len(points), max(32, 2 * k))
    cells = KDTree.fit(points, width, tight=True)
    home = cells.home(points)
    by_cell = home.argsort(kind="stable")
    sizes = np.bincount(home)
    starts = sizes.cumsum() - sizes

    for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
        chunk = queries[offset : offset + _QUERY_BATCH_SIZE]
        bound = radius2[offset : offset + _QUERY_BATCH_SIZE]
        if width >= k:
            # Any k points bound the search, and those stored with the query's cell bound it well.
            first = np.minimum(starts[cells.home(chunk)], len(points) - width)
            nearby = points[by_cell[first[:, None] + np.arange(width)]]
            trial = np.partition(squared_distance(chunk[:, None], nearby), k - 1)
            bound = np.minimum(bound, trial[:, k - 1])
        visitors, visited = cells.reach(chunk, bound)
        best = found[0]
        for at in range(0, len(visited), _VISIT_BATCH_SIZE):
            cell = visited[at : at + _VISIT_BATCH_SIZE]
            counts = sizes[cell]
            query = visitors[at : at + _VISIT_BATCH_SIZE].repeat(counts)
            slots = (starts[cell] - counts.cumsum() + counts).repeat(
                counts
            ) + np.arange(len(query))
            distance = squared_distance(chunk[query], points[by_cell[slots]])
            inside = distance <= bound[query]
            hits = query[inside], by_cell[slots[inside]], distance[inside]
            best = _select_top_k(*map(np.concatenate, zip(best, hits)), k)
        found.append((best[0] + offset, *best[1:]))
    return tuple(map(np.concatenate, zip(*found)))


def _select_top_k(
    query: np.ndarray, point: np.ndarray, distance: np.ndarray, k: int
) -> tuple:
    order = np.lexsort((point, distance, query))
    owner = query[order]
    kept = order[np.arange(len(owner)) - owner.searchsorted(owner) < k]
    return query[kept], point[kept], distance[kept]

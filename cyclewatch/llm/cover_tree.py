"""Exact searches for large inner products in a cover tree.

Every vector gets one more number that brings it to a common length, which changes no
inner product with a query. On that sphere, the angle between a query and a node's centre,
give or take the angle that the node covers, bounds the products of all its members.
"""

from __future__ import annotations

import numpy as np

#: Children of a node at most, and members below which a node is a leaf.
CHILDREN, LEAF_ROWS = 16, 32
#: Leaves verified at first; then four times as many each time.
FIRST_LEAVES = 16


class Products:
    """Inner products of a query with members of a tree, each leaf computed when first asked for.

    Those of whole numbers are exact, and held at the limits of 64 bits.
    """

    def __init__(self, tree: CoverTree, query: np.ndarray):
        self.tree, self.query = tree, query
        self.values = np.empty(len(tree.ids), tree.rows.dtype)
        self.known = np.zeros(len(tree.leaves), dtype=bool)
        largest = tree.largest * float(np.abs(query).max(initial=0)) * len(query)
        self.plain = tree.rows.dtype.kind != "i" or largest < 1 << 53

    def of(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The members of ``leaves`` and their products."""
        new = leaves[~self.known[leaves]]
        members = self.tree.members(leaves)
        if not len(new):
            return members, self.values[members]
        self.known[new] = True
        new = members if len(new) == len(leaves) else self.tree.members(new)
        if self.plain:
            self.values[new] = self.tree.centres[new] @ self.query
        else:
            limits = np.iinfo(np.int64)
            self.values[new] = np.clip(self.tree.rows[new].astype(object) @ self.query.astype(object),
                                       limits.min, limits.max)
        return members, self.values[members]


class CoverTree:
    """A tree over the rows of a matrix with ids and labels.

    The children of a node are centred on members far from each other, the first on the node's own
    centre, until ``CHILDREN`` of them cover the node. Members are in tree order, so a node is a range.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        real = rows.astype(np.float64)
        squares = np.square(real).sum(axis=1)
        self.length = float(np.sqrt(squares.max(initial=0)))
        lifted = np.column_stack([real, np.sqrt(np.maximum(self.length ** 2 - squares, 0))])
        lifted /= self.length or 1
        order, self.levels, self.leaves = self._grow(lifted)
        self.ids, self.labels, self.rows, self.centres = ids[order], labels[order], rows[order], real[order]
        self.largest = float(np.abs(real).max(initial=0))

    def _grow(self, unit: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]], np.ndarray]:
        """Member order, per level (centre, covered angle, parent, leaf number or -1), and leaf ranges."""
        order, levels, leaves = np.arange(len(unit)), [], []
        nodes = [(0, len(unit), -1)]
        while nodes:
            level, below = [], []
            for start, end, parent in nodes:
                members = order[start:end]
                to_centre = unit[members] @ unit[members[0]]
                covered = float(np.arccos(np.clip(to_centre.min(), -1, 1)))
                leaf = end - start <= LEAF_ROWS or (unit[members] == unit[members[0]]).all()
                level.append((start, covered, parent, len(leaves) if leaf else -1))
                if leaf:
                    leaves.append((start, end))
                    continue
                nearest, child, first = to_centre, np.zeros(len(members), np.int64), [0]
                nearest[0] = np.inf
                while len(first) < CHILDREN and nearest.min() < 1 - 1e-12:
                    first.append(int(nearest.argmin()))
                    near = unit[members] @ unit[members[first[-1]]]
                    near[first[-1]] = np.inf
                    child = np.where(near > nearest, len(first) - 1, child)
                    nearest = np.maximum(near, nearest)
                head = np.ones(len(members), np.int64)
                head[first] = 0  # a child's centre comes first in its range
                by_child = np.lexsort((head, child))
                order[start:end] = members[by_child]
                edges = start + np.searchsorted(child[by_child], np.arange(len(first) + 1))
                if len(first) == 1:  # equal but for rounding
                    level[-1] = (*level[-1][:3], len(leaves))
                    leaves.append((start, end))
                    continue
                below += [(int(a), int(b), len(level) - 1) for a, b in zip(edges, edges[1:]) if b > a]
            levels.append(tuple(map(np.array, zip(*level))))
            nodes = below
        return order, levels, np.array(leaves)

    def members(self, leaves: np.ndarray) -> np.ndarray:
        starts, sizes = self.leaves[leaves, 0], self.leaves[leaves, 1] - self.leaves[leaves, 0]
        return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)

    def bounds(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest products of each query with each leaf.

        Level by level, nodes that cannot hold a product between ``low`` and ``high`` of any query
        are skipped with all below them; the greatest product of their leaves is minus infinity.
        """
        scale = np.linalg.norm(queries, axis=1)[:, None] * self.length
        slack = 1e-7 * scale
        least = np.full((len(queries), len(self.leaves)), -np.inf)
        most, alive = least.copy(), np.array([True])
        for centre, covered, parent, leaf in self.levels:
            at = np.flatnonzero(alive[parent])
            alive = np.zeros(len(parent), dtype=bool)
            if not len(at):
                continue
            angle = np.arccos(np.clip(queries @ self.centres[centre[at]].T / np.where(scale > 0, scale, 1), -1, 1))
            upper = scale * np.cos(np.maximum(angle - covered[at], 0)) + slack
            lower = scale * np.cos(np.minimum(angle + covered[at], np.pi)) - slack
            kept = ((upper >= low[:, None]) & (lower <= high[:, None])).any(axis=0)
            alive[at[kept]] = True
            ends = kept & (leaf[at] >= 0)
            least[:, leaf[at[ends]]], most[:, leaf[at[ends]]] = lower[:, ends], upper[:, ends]
        return least, most

    def best(self, known: Products, least: np.ndarray, most: np.ndarray, count: int, wanted,
             low: float = -np.inf, high: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
        """Ids and products of the ``count`` members with the greatest products, ties by id.

        ``wanted(members, products)`` says which of a range of members count. Leaves are verified in the
        order of their greatest possible product, until none left can hold a better one.
        """
        open_ = np.flatnonzero((most > -np.inf) & (most >= low) & (least <= high))
        open_ = open_[np.argsort(-most[open_], kind="stable")]
        ids, products = np.zeros(0, np.int64), np.zeros(0, self.rows.dtype)
        done, step = 0, FIRST_LEAVES
        while done < len(open_) and (len(ids) < count or most[open_[done]] >= products[-1]):
            members, found = known.of(open_[done:done + step])
            good = np.flatnonzero(wanted(members, found))
            if len(good) > count:  # sort no more than the best and their ties
                good = good[found[good] >= np.partition(found[good], -count)[-count]]
            ids = np.concatenate([ids, self.ids[members[good]]])
            products = np.concatenate([products, found[good]])
            top = np.lexsort((ids, -products))[:count]
            ids, products = ids[top], products[top]
            done, step = done + step, 4 * step
        return ids, products


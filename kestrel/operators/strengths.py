"""The strongest candidates of many users, added up inside the tasks.

Nearly every item may be a candidate for nearly every user, so their strengths
are never written out as rows: a task adds up those of one user at a time and
keeps the best.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Tasks get these functions by value, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Partners:
    """The partners of every item with their scores; of items with very many as whole rows, which add up faster."""

    def __init__(self, items: np.ndarray, partners: np.ndarray, scores: np.ndarray):
        self.candidates, places = np.unique(partners, return_inverse=True)
        self.items, own = np.unique(items, return_inverse=True)
        order = np.argsort(own, kind="stable")
        borders = np.cumsum([0, *np.bincount(own, minlength=len(self.items))])
        places, scores = places[order], scores[order]
        self.lists = [(places[a:b], scores[a:b]) for a, b in zip(borders, borders[1:])]
        for i, (of_item, given) in enumerate(self.lists):
            if 4 * len(of_item) > len(self.candidates):
                reached, row = np.zeros(len(self.candidates), bool), np.zeros(len(self.candidates))
                reached[of_item], row[of_item] = True, given
                self.lists[i] = reached, row

    def strengths(self, items: np.ndarray, given: np.ndarray) -> np.ndarray:
        """Sum of score times rating for every candidate; minus infinity for rated items and where no rated item is a partner."""
        total, reached = np.zeros(len(self.candidates)), np.zeros(len(self.candidates), bool)
        for i, stars in zip(_places(self.items, items).tolist(), given.tolist()):
            if i >= 0 and stars == stars:
                of_item, scores = self.lists[i]
                if of_item.dtype == bool:
                    total += stars * scores
                    reached |= of_item
                else:
                    total[of_item] += stars * scores
                    reached[of_item] = True
        rated = _places(self.candidates, items)
        reached[rated[rated >= 0]] = False
        total[~reached] = -np.inf
        return total


def _places(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value stands in the sorted ``known``; -1 if it doesn't."""
    if not len(known):
        return np.full(len(wanted), -1)
    found = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return np.where(known[found] == wanted, found, -1)


def greatest(values: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` greatest values, compared to 9 decimals, ties to the earlier place."""
    some = values[::16]
    # The k-th of some values is no greater than the k-th of all.
    least = np.partition(some, -k)[-k] if len(some) >= k else -np.inf
    near = np.flatnonzero((values >= least - 1e-8) & (values > -np.inf))
    return near[np.argsort(-np.floor(values[near] * 1e9 + 0.5), kind="stable")[:k]]


def strongest(batches: Iterator[pa.RecordBatch], partners: Partners, k: int) -> Iterator[pa.RecordBatch]:
    """``user_id, position, item_id, strength`` from users with their lists of ``items`` and ``given`` ratings.

    Where users also have a list ``sought``, ``hit`` tells whether the item is on it."""
    for batch in batches:
        borders = batch["items"].offsets.to_numpy()
        borders, items = borders - borders[0], batch["items"].flatten().to_numpy()
        given = batch["given"].flatten().to_numpy(zero_copy_only=False)
        best, strengths = [], []
        for a, b in zip(borders.tolist(), borders[1:].tolist()):
            total = partners.strengths(items[a:b], given[a:b])
            best.append(greatest(total, k))
            strengths.append(total[best[-1]])
        if best:
            counts = [len(own) for own in best]
            found = {"user_id": np.repeat(batch["user_id"].to_numpy(), counts),
                     "position": np.concatenate([np.arange(1, n + 1, dtype=np.int32) for n in counts]),
                     "item_id": partners.candidates[np.concatenate(best)], "strength": np.concatenate(strengths)}
            if "sought" in batch.schema.names:
                sought = batch["sought"].to_pylist()
                found["hit"] = np.concatenate([np.isin(partners.candidates[own], own_sought)
                                               for own, own_sought in zip(best, sought)])
            yield pa.RecordBatch.from_pydict(found)

"""Joining items into groups inside one task."""

from __future__ import annotations

import numpy as np


class Groups:
    """Items 0..n-1, each in a group named by its smallest item; groups can be joined."""

    def __init__(self, labels: np.ndarray):
        """labels: equal for items that belong together from the start."""
        _, first, inverse = np.unique(labels, return_index=True, return_inverse=True)
        self.of = first[inverse]

    def join(self, items: np.ndarray) -> None:
        """Make one group of all groups that hold any of the items."""
        names = np.unique(self.of[items])
        if len(names) > 1:
            self.of[np.isin(self.of, names)] = names[0]

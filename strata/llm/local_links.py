"""Connected components of the links found inside one task, as numpy arrays."""

from __future__ import annotations

import numpy as np

from strata.session import ship_by_value

ship_by_value(__name__)


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For items 0..n-1 linked by the pairs ``(a[i], b[i])``, the smallest item each reaches."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        if (root[a] == low).all() and (root[b] == low).all():
            return root
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while not np.array_equal(root, root[root]):
            root = root[root]

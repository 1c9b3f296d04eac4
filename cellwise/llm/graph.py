"""Linking rows inside one task, before the distributed rounds.

A task that finds many links between its rows hands on a star per component,
one edge per row, instead of every pair it found.
"""

from __future__ import annotations

import numpy as np


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component labels after linking positions ``a[i]`` and ``b[i]``.

    ``labels[i]`` is the smallest position in the component of position i, and
    stays so. Roots are hooked onto smaller roots and paths are halved until
    no link joins two components.
    """
    while True:
        ra, rb = labels[a], labels[b]
        apart = ra != rb
        if not apart.any():
            return labels
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(labels, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            up = labels[labels]
            if np.array_equal(up, labels):
                break
            labels = up

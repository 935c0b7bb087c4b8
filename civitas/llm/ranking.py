"""The best entries of many groups at once, for tasks that rank in arrays."""

from __future__ import annotations

import numpy as np


def best_per_group(group: np.ndarray, score: np.ndarray, tie: np.ndarray, keep: int) -> np.ndarray:
    """Places of the ``keep`` highest scores of every group, best first, groups in order.

    Of equal scores, those with the smaller ``tie`` come first.
    """
    order = np.lexsort((tie, -score, group))
    if not order.size:
        return order
    sorted_groups = group[order]
    first = np.flatnonzero(np.r_[True, sorted_groups[1:] != sorted_groups[:-1]])
    rank = np.arange(order.size) - np.repeat(first, np.diff(np.r_[first, order.size]))
    return order[rank < keep]

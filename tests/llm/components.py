"""Brute-force reference implementation of connected components."""

import numpy as np


def component_labels(adjacency: np.ndarray) -> list[int]:
    """Label each node of a symmetric adjacency matrix with the smallest node index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        next_labels = np.minimum(
            labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)
        )
        if (next_labels == labels).all():
            return labels.tolist()
        labels = next_labels[next_labels]

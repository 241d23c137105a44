"""Ridge regression linear algebra shared by the classifiers."""

from __future__ import annotations

import numpy as np


def ridge_inverse(gram: np.ndarray, ridge: float) -> np.ndarray:
    """Invert a Gram matrix with the ridge penalty added to its diagonal.

    Uses an eigendecomposition because the LU decomposition behind ``numpy.linalg.inv`` can
    deadlock in a process that has forked, which happens when starting Spark.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvectors / (eigenvalues + ridge) @ eigenvectors.T

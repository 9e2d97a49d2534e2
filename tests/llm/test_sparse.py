"""Test sparse matrix operations and logistic regression against their dense equivalents."""

import numpy as np

from ledgerloom.llm.logistic import fit_logistic, fit_sparse_logistic
from ledgerloom.llm.sparse import SparseRows


def test_sparse_products_and_fitted_weights_match_dense():
    rng = np.random.default_rng(1)
    dense = (rng.random((500, 40), np.float32) * (rng.random((500, 40)) < 0.08)).astype(
        np.float64
    )
    sparse = SparseRows.from_counts(
        dense.nonzero()[1], dense[dense > 0], (dense > 0).sum(axis=1), 40
    )
    weights = rng.normal(size=40)
    noise = rng.normal(size=500)
    columns = np.array([7, 3, 39])
    assert np.allclose(sparse @ weights, dense @ weights)
    assert np.allclose(sparse.column_sums(noise), noise @ dense)
    assert np.allclose(
        sparse[noise > 0].select(columns) @ weights[:3],
        dense[noise > 0][:, columns] @ weights[:3],
    )
    leading_rows = sparse[np.arange(500) < 300]
    assert np.allclose(leading_rows @ weights, dense[:300] @ weights)
    assert np.shares_memory(leading_rows.entries.values, sparse.entries.values)
    labels = (dense @ weights + noise > 0).astype(int)
    assert np.allclose(
        fit_sparse_logistic(sparse, labels, 0.1),
        fit_logistic(dense, labels, 0.1),
        atol=0.05,
    )

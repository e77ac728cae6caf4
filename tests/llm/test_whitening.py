import numpy as np
import pytest

from tallyhouse.llm.bidiagonal import principal_directions
from tallyhouse.llm.whitening import whiten

SCHEMA = "key long, vector array<float>, component string, n int, x string"


def embedded(spark, vectors):
    return spark.createDataFrame([(key, vector, "x", 1, None) for key, vector in vectors], SCHEMA).repartition(3)


def on_grid(vectors):
    return np.floor(np.array(vectors, dtype=np.float32).astype(float) * 64).astype(int) + 1_000_000


def expected(vectors, count):
    """Whitened rows, explained shares, n and deviations from the eigenvectors of the covariance."""
    x = on_grid(vectors)
    fit = np.unique(x, axis=0)
    centred, rows = fit - fit.mean(axis=0), x - fit.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    values, directions = values[::-1][:count], directions[:, ::-1][:, :count]
    share = values / np.trace(centred.T @ centred / len(fit))
    return rows @ directions / np.sqrt(values), share, len(fit), ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)


def test_whitened_vectors_match_eigenvectors(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.standard_normal((300, 12)) * np.linspace(3, 0.5, 12)).tolist()
    vectors += [vectors[0]] * 150  # a third of all rows are one vector
    found = whiten(embedded(spark, enumerate(vectors)), "key", "vector", components=5).collect()
    white, share, n, deviations = expected(vectors, 5)
    assert len(found) == 5 * len(vectors)
    signs = {row.component: np.sign(row.whitened * white[0, row.component - 1]) for row in found if row.key == 0}
    for row in found:
        assert row.whitened * signs[row.component] == pytest.approx(white[row.key, row.component - 1], abs=1e-9)
        assert (row.n, row.deviation) == (n, deviations[row.key])
        assert row.explained == pytest.approx(share[row.component - 1], rel=1e-9) and row.identity_error < 1e-9


def test_whitening_of_odd_rows(spark):
    odd = [(1, None), (2, []), (3, [1.0, None]), (4, [1.0, float("nan")]), (5, [float("inf"), 1.0]), (6, [1.0, 2.0, 3.0])]
    good = [(7, [0.0, 0.0]), (7, [0.0, 0.0]), (None, [1.0, 2.0]), (9, [2.0, 4.0])]
    found = whiten(embedded(spark, odd + good), "key", "vector").collect()
    # The three points lie on a line, so there is one direction.
    assert sorted(((row.key or 0), row.component, round(abs(row.whitened), 9)) for row in found) == [
        (0, 1, 0.0), (7, 1, 1.224744871), (7, 1, 1.224744871), (9, 1, 1.224744871)
    ]
    assert {row.n for row in found} == {3} and {round(row.explained, 12) for row in found} == {1.0}
    for rows in (odd[:5], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        empty = whiten(embedded(spark, rows), "key", "vector")
        assert empty.count() == 0 and empty.columns[0] == "key"


@pytest.mark.parametrize("spread", [np.linspace(5, 1, 30), 10.0 ** -np.arange(30), [3.0] * 10 + [1.0] * 20, 3 + 1e-12 * np.arange(30), [2.0] * 4 + [0.0] * 26])
def test_principal_directions_of_close_wide_and_equal_values(spread):
    turned = np.linalg.qr(np.random.default_rng(7).standard_normal((30, 30)))[0]
    matrix = np.diag(spread) @ turned
    values, directions = principal_directions(np.linalg.qr(matrix, mode="r"), 12)
    assert values == pytest.approx(np.sort(spread)[::-1][:len(values)] ** 2, rel=1e-9)
    assert len(values) == min(12, (np.array(spread) > 1e-13).sum())
    assert np.abs(directions.T @ directions - np.eye(len(values))).max() < 1e-10
    assert np.abs(matrix.T @ matrix @ directions - directions * values).max() < 1e-12 * max(spread) ** 2 * 10

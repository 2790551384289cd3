import math

import numpy as np
import pytest

from tablestage.llm.whitening import orthogonal_columns, pivoted_cholesky, whitened_embeddings

SCHEMA = "vec_id bigint, embedding array<float>, component string"


def cloud(n, size, rank, seed=1):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(n, rank)) / np.arange(1, rank + 1)) @ rng.normal(size=(rank, size)) + rng.normal(size=size)


def store(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    return whitened_embeddings(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("size,rank", [(1, 1), (2, 2), (7, 7), (12, 5), (33, 33)])
def test_factor_and_rotation(size, rank):
    matrix = np.cov(cloud(400, size, rank).T, bias=True).reshape(size, size)
    factor = pivoted_cholesky(matrix)
    assert factor.shape == (size, rank)
    assert np.allclose(factor @ factor.T, matrix, rtol=0, atol=1e-13 * np.trace(matrix))
    columns = orthogonal_columns(factor)
    assert np.allclose(columns @ columns.T, matrix, rtol=0, atol=1e-13 * np.trace(matrix))
    found = np.sort((columns**2).sum(0))
    assert np.allclose(found, np.linalg.eigvalsh(matrix)[-rank:], rtol=1e-10)


def test_embeddings_match_a_plain_version(spark, tmp_path):
    vectors = cloud(300, 6, 6).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(900, rows[5][1], "x"), (900, rows[5][1], "x"), (None, rows[6][1], None)]
    odd = [None, [], [1.0] * 5 + [None], [math.nan] * 6, [math.inf] * 6, [1.0] * 7]
    got = store(spark, tmp_path, rows + [(1000 + i, v, "odd") for i, v in enumerate(odd)])
    whole = np.floor(256 * np.array([r[1] for r in rows], float)).astype(int)
    fit = np.unique(whole, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    by_vector = {}
    for r in got:
        by_vector.setdefault(r.vec_id, {})[r.component] = r
        assert r.n == n and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
    assert len(got) == 4 * len(rows) and set(by_vector) == {r[0] for r in rows}
    expected = (whole - sums / n) @ directions[:, :4] / np.sqrt(values[:4])
    signs = np.sign([by_vector[0][c + 1].whitened * expected[0, c] for c in range(4)])
    for (vec_id, *_), x, place in zip(rows, whole, expected):
        assert [by_vector[vec_id][c + 1].whitened for c in range(4)] == pytest.approx(list(signs * place), abs=1e-8)
        assert by_vector[vec_id][1].deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums))


def test_few_directions_and_no_rows(spark, tmp_path):
    line = [(i, [float(i), 2.0 * i, 1.0], None) for i in range(9)]
    assert {r.component for r in store(spark, tmp_path / "line", line)} == {1}
    assert store(spark, tmp_path / "point", [(1, [1.0, 2.0], None)] * 3) == []
    assert store(spark, tmp_path / "none", []) == []

"""Vector codes against k-means that compares everything with everything."""

import numpy as np
import pytest

from eventide.llm import vector_codes as V

SCHEMA = "vec_id long, embedding array<float>, label int, error string, sums string"


def plain(vectors: np.ndarray, n_parts: int, n_entries: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = np.floor(vectors.astype(np.float64) * 256).astype(np.int64).reshape(len(vectors), n_parts, -1)
    books = parts[:n_entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        distances = ((parts[:, :, None] - books[None]) ** 2).sum(3)
        code = distances.argmin(2)
        for part, entry in [] if last else np.ndindex(books.shape[:2]):
            mine = parts[code[:, part] == entry, part]
            if len(mine):
                books[part, entry] = mine.sum(0) // len(mine)
    return code, distances.min(2).sum(1), books


@pytest.mark.parametrize("scale, rounds", [(0.2, 2), (0.004, 4), (300.0, 3)])
def test_codes_equal_those_of_full_comparison(spark, scale, rounds):
    rng = np.random.default_rng(5)
    # Small scales give many equal distances; far clusters let most bounds hold.
    centres = rng.normal(size=(40, 32)) * scale * 5
    vectors = (centres[rng.integers(40, size=2000)] + rng.normal(size=(2000, 32)) * scale).astype(np.float32)
    rows = [(i, v.tolist(), i % 3 or None, "x", "y") for i, v in enumerate(vectors)]
    odd = [(-1, None, 1, "x", "y"), (-2, [None, *[0.0] * 31], 1, "x", "y"), (-3, [float("nan")] * 32, 1, "x", "y"), (-4, [float("inf")] * 32, None, "x", "y"), (9000, [1.0], 1, "x", "y")]
    docs = spark.createDataFrame([*rows, *odd], SCHEMA).repartition(4)
    coded, books = V.vector_codes(docs, n_parts=8, n_entries=32, rounds=rounds)
    code, error, entries = plain(vectors, 8, 32, rounds)
    assert (books.entries == entries).all()
    found = {r.vec_id: (list(r.code), r.error, r.label, r.sums) for r in coded.collect()}
    assert found == {i: (code[i].tolist(), error[i], i % 3 or None, "y") for i in range(len(rows))}


def test_bounds_settle_most_parts_without_a_full_comparison(monkeypatch):
    rng = np.random.default_rng(6)
    centres = rng.integers(-2000, 2000, (1, 64, 4))
    parts = centres[0, rng.integers(64, size=5000)][:, None] + rng.integers(-20, 20, (5000, 1, 4))
    before = V.Codebooks(centres)
    known = V.assign_fully(before, parts, 4)
    after = V.Codebooks(centres + rng.integers(-3, 4, centres.shape))
    moved = np.sqrt(((after.entries - before.entries) ** 2).sum(2))
    compared = []
    full = V.assign_fully
    monkeypatch.setattr(V, "assign_fully", lambda books, rows, b: compared.append(len(rows)) or full(books, rows, b))
    again = V.assign_again(after, moved, parts, known, 4)
    assert (again.code == full(after, parts, 4).code).all()
    assert sum(compared) < 500


def test_few_repeated_and_no_vectors(spark):
    rows = [(1, [0.5] * 4, 1, "x", "y")] * 3 + [(1, [0.25] * 4, None, "x", "y"), (None, [2.0] * 4, 1, "x", "y")]
    coded, books = V.vector_codes(spark.createDataFrame(rows, SCHEMA), n_parts=2)
    assert books.entries.shape == (2, 5, 2)
    assert sorted(r.error for r in coded.collect()) == [0] * 5
    nothing, books = V.vector_codes(spark.createDataFrame([], SCHEMA))
    assert nothing.count() == 0 and books is None
    with pytest.raises(ValueError):
        V.vector_codes(spark.createDataFrame(rows, SCHEMA), n_parts=3)

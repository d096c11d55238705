"""Vector compression and whitening on small made-up vectors, against plain numpy versions."""

import hashlib

import numpy as np
import pytest

from cardwright.llm import vector_codes, whitening

NAN, INF = float("nan"), float("inf")
# The operators' own column names, on the input, must not disturb them.
SCHEMA = "vec_id long, embedding array<float>, label int, size string, x string, code string, error string, n string, component string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, label, *"abcdef") for i, v, label in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((7, 19))
    good = [(i * 2, (centres[i % 7] + 0.3 * rng.standard_normal(19)).astype(np.float32).tolist(), i % 4 or None) for i in range(150)]
    again = [(900, good[5][1], 1), (900, good[5][1], 1), (None, good[6][1], None), (901, good[7][1], 2)]
    other_lengths = [(1000 + i, [float(i % 3), 2.0], 1) for i in range(5)] + [(1100, [], 1), (1101, [1.0], 2)]
    unusable = [(-1, None, 1), (-2, [1.0, None], 1), (-3, [NAN] * 19, 1), (-4, [INF] + [0.0] * 18, 1)]
    return good + again + other_lengths + unusable


def plain_codes(vectors, parts, entries, rounds, scale):
    """Codes, errors and codebook from all distances."""
    x = np.floor(np.array(vectors, np.float64) * scale).astype(np.int64)
    width = -(-x.shape[1] // parts)
    x = np.pad(x, ((0, 0), (0, parts * width - x.shape[1]))).reshape(len(x), parts, width)
    book = x[:entries].copy()
    for last in [False] * rounds + [True]:
        apart = ((x[:, None] - book[None]) ** 2).sum(axis=3)
        nearest = apart.argmin(axis=1)
        if last:
            return nearest, apart.min(axis=1).sum(axis=1), book.transpose(1, 0, 2)
        for e, p in np.ndindex(len(book), parts):
            mine = x[nearest[:, p] == e, p]
            if len(mine):
                book[e, p] = [sum(column) // len(mine) for column in mine.T.tolist()]


@pytest.mark.parametrize("entries", [16, 70])  # 70 entries need two masks
def test_codes_match_all_distances(spark, rows, entries):
    codes, books = vector_codes.compress_vectors(table(spark, rows), entries=entries, keep=("label",))
    got = codes.collect()
    usable = [r for r in rows if r[1] is not None and all(v is not None and np.isfinite(v) for v in r[1])]
    assert len(got) == len(usable)
    for size in (19, 2, 1):
        # Null ids come last.
        expected = sorted((r for r in usable if len(r[1]) == size), key=lambda r: (r[0] is None, r[0]))
        code, error, book = plain_codes([r[1] for r in expected], 8, entries, 6, 4096)
        assert (books[size] == book).all()
        found = sorted((r for r in got if r["size"] == size), key=lambda r: (r["vec_id"] is None, r["vec_id"]))
        assert [(r["vec_id"], r["label"], r["code"], r["error"]) for r in found] == [
            (i, label, c, e) for (i, _, label), c, e in zip(expected, code.tolist(), error.tolist())]


def test_nearest_entries_keep_the_lower_index_of_equal_ones():
    rng = np.random.default_rng(1)
    entries, x = rng.integers(-3, 3, (100, 4)), rng.integers(-4, 4, (500, 4))
    apart = ((x[:, None] - entries[None]) ** 2).sum(axis=2)
    index, distance = vector_codes.nearest_entries(entries, x)
    assert (index == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_vector_code_query(spark, rows, scratch_dir):
    rows = [r for r in rows if r[1] is None or len(r[1]) == 19]
    table(spark, rows).write.parquet(f"{scratch_dir}/embeddings.parquet")
    got = vector_codes.vector_codes(spark, scratch_dir).collect()
    usable = sorted((r for r in rows if r[1] is not None and all(np.isfinite(r[1]))), key=lambda r: (r[0] is None, r[0]))
    code, error, book = plain_codes([r[1] for r in usable], 8, 16, 6, 4096)
    of_label = {}
    for (_, _, label), e in zip(usable, error.tolist()):
        of_label[label] = of_label.get(label, 0) + e
    digest = hashlib.sha256(",".join(str(v) for v in book.flatten().tolist()).encode()).hexdigest()
    expected = [(i, "".join(f"{c:02x}" for c in cs), e, of_label[label], digest) for (i, _, label), cs, e in zip(usable, code.tolist(), error.tolist())]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_empty_tables(spark, rows, scratch_dir):
    nothing = table(spark, rows).where("false")
    codes, books = vector_codes.compress_vectors(nothing)
    assert codes.count() == 0 and not books
    assert whitening.whiten_vectors(nothing).count() == 0
    nothing.write.parquet(f"{scratch_dir}/embeddings.parquet")
    assert vector_codes.vector_codes(spark, scratch_dir).count() == 0


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1, 0.5], [3, 3, 3, 3, 3, 0], [2, 2 - 1e-13, 2 - 1e-9, 1, 1, 1], [7, 0, 0, 0, 0, 0], [0] * 6])
def test_eigenvectors(values):
    basis, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((6, 6)))
    matrix = (basis * values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_eigenvectors(matrix, 4)
    assert np.allclose(found, values[:4], atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-13)


def test_whitening_matches_numpy(spark, rows):
    got = whitening.whiten_vectors(table(spark, rows)).collect()
    for size in (19, 2):
        mine = [r for r in rows if r[1] is not None and len(r[1]) == size and all(v is not None and np.isfinite(v) for v in r[1])]
        x = np.floor(256 * np.array([r[1] for r in mine])).astype(np.int64)
        distinct = np.unique(x, axis=0)
        n, sums = len(distinct), distinct.sum(axis=0)
        values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
        values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
        for (vec_id, _, _), deviation, centred in zip(mine, ((n * x - sums) ** 2).sum(axis=1), x - sums / n):
            found = sorted((r for r in got if r["vec_id"] == vec_id), key=lambda r: r["component"])[:: 2 if vec_id == 900 else 1]
            assert [r["component"] for r in found] == list(range(1, min(4, size) + 1))
            for r, value, vector in zip(found, values, vectors.T):
                assert (r["n"], r["deviation"]) == (n, deviation) and r["identity_error"] < 1e-9
                assert r["explained"] == pytest.approx(value / np.trace(np.cov(distinct.T, bias=True)), abs=1e-12)
                if value > 1e-6:
                    assert abs(r["whitened"]) == pytest.approx(abs(centred @ vector) / np.sqrt(value), abs=1e-9)
                else:
                    assert r["whitened"] is None
    # One vector alone has no variance; an empty one has no component.
    assert [(r["vec_id"], r["component"], r["n"], r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in got
            if r["vec_id"] in (1100, 1101)] == [(1101, 1, 1, 0, None, None, None)]


def test_whitening_query(spark, rows, scratch_dir):
    table(spark, [r for r in rows if r[0] != 900]).write.parquet(f"{scratch_dir}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, scratch_dir).toPandas().query("vec_id < 300")
    spread = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert spread.shape == (150, 4) and np.allclose(np.cov(spread.T, bias=True), np.eye(4), atol=1e-9)

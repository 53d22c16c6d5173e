"""Main text of pages and the vector jobs against brute-force versions.

All pages and vectors are made up for these tests.
"""

import hashlib
import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.llm import eigen, main_text, vector_codes, whitening

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p><p>no";</script></head>
<body class="has-sidebar"><header><h2>Site</h2></header><nav><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></nav>
<div class="cookie-notice">We use cookies.</div><!-- <p>no</p> --><div id=top-ad>Buy &amp; save</div>
<article><h1>A  title</h1><p><b>One &lt;two&gt;&nbsp;
three<p>Short.</p><form>Your mail <input> please</form><ul><li>first<li>second <a href=x>link</a></ul>
<aside>Read this too</aside><p>Line<br>break &eacute;t&eacute;</p>
<div class="post-comments"><p>A reader liked every word of this and says so at some length, as readers do.</p></div></article>
<footer>&copy; Site</footer>"""
ARTICLE = "A title\nOne <two> three\nShort.\nfirst\nsecond link\nLine break été"


def test_article_is_kept_and_everything_around_it_left_out():
    assert main_text.main_text(PAGE) == ARTICLE


@pytest.mark.parametrize("html, text", [
    ("", ""), ("plain words", "plain words"), ("a < b &amp; c", "a < b & c"), ("<p>cut off <b", "cut off"),
    ("<ul><li><a href=/>Home</a><li><a href=/n>News</a></ul><div>The story begins here.</div><div>© Site</div>", "The story begins here."),
    ("<form id=page><div class=story>All in a form</div><div>Search</div></form>", "All in a form"),
    ("<main><div class='post-header'><h1>Own header</h1></div><p>Text</main><div class=header>Site header</div>", "Own header\nText"),
])
def test_pages_without_the_usual_marks(html, text):
    assert main_text.main_text(html) == text


@pytest.mark.parametrize("piece", ["<", "<!--", "<a ", '<div class="', "<script>", "</p></div>", "<div>", "&", "<li><nav>x</nav>"])
def test_unfinished_markup_is_read_in_linear_time(piece):
    main_text.main_text(piece * 30_000)


def test_cut_is_the_cheapest_of_all_labellings():
    rng = np.random.default_rng(5)
    for size in (1, 2, 5, 9):
        for _ in range(20):
            weights = rng.integers(-9, 10, size).tolist()
            ties = [(a, b, int(rng.integers(1, 7))) for a, b in itertools.combinations(range(size), 2) if rng.random() < 0.5]

            def cost(kept):
                return (sum(w for w, k in zip(weights, kept) if w > 0 and not k) - sum(w for w, k in zip(weights, kept) if w < 0 and k)
                        + sum(s for a, b, s in ties if kept[a] != kept[b]))

            assert cost(main_text.cheapest_cut(weights, ties)) == min(map(cost, itertools.product((False, True), repeat=size)))


def test_every_page_row_gives_its_text(spark):
    rows = [(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (2, None, None, "x"), (None, "v", "", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    found = main_text.extract_main_text(pages)
    assert found.columns == ["page_id", "url", "text"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(
        [(1, "u", ARTICLE), (1, "u", ARTICLE), (2, None, ""), (None, "v", "")], key=repr)
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_eigenvectors_match_a_dense_solver():
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.standard_normal((40, 40)))[0]
    mixed = rng.standard_normal((30, 60))
    for matrix in (np.eye(9), np.ones((9, 9)), np.diag([5.0, 5, 5, 3, 3, 1]), mixed @ mixed.T, np.diag([2.0]), np.zeros((4, 4)),
                   turn @ np.diag([3.0] * 5 + [2.9999999] * 5 + [1.0] * 30) @ turn.T):
        count = min(8, len(matrix))
        values, vectors = eigen.leading_eigenvectors(matrix, count)
        scale = max(np.abs(matrix).max(), 1)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:count], atol=1e-12 * scale * len(matrix))
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * scale * len(matrix))
        assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-12)


VECTORS = "vec_id bigint, embedding array<float>, label int, n string, code string, error string"


@pytest.fixture(scope="module")
def embeddings(spark):
    """Clustered vectors with repeats, ties, nulls and broken ones; the extra columns are named like results."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(5, 16))
    rows = [(i, (centres[i % 5] + 0.2 * rng.normal(size=16)).tolist(), [None, 1, 2][i % 3]) for i in range(400)]
    rows += [rows[7], rows[7], (None, rows[9][1], 4), (500, None, 1), (501, [None] + [0.0] * 15, 1), (502, [float("nan")] * 16, 2),
             (503, [float("inf")] * 16, None)]
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], VECTORS).repartition(3)


def usable(embeddings):
    return [(r.vec_id, r.embedding, r.label) for r in embeddings.collect()
            if r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)]


def test_whitened_coordinates_are_white_and_deviations_exact(embeddings):
    found = whitening.whiten(embeddings).toPandas()
    rows = usable(embeddings)
    x = np.floor(np.array([r[1] for r in rows]) * 1024).astype(np.int64) + 100_000
    n = len(x)
    assert len(found) == 8 * n and (found["n"] == n).all() and found["identity_error"].max() < 1e-9
    exact = sorted((r[0] if r[0] is not None else -1, int(d)) for r, d in zip(rows, ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)))
    first = found[found["component"] == 1].fillna({"vec_id": -1})
    assert sorted(zip(first["vec_id"], map(int, first["deviation"]))) == exact
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    for k in range(1, 9):
        part = found[found["component"] == k]
        white = (x - x.mean(axis=0)) @ axes[:, -k] / np.sqrt(values[-k])
        got = part["whitened"].to_numpy()
        assert np.allclose(np.sort(got), np.sort(white), atol=1e-8) or np.allclose(np.sort(got), np.sort(-white), atol=1e-8)
        assert np.allclose(part["explained"], values[-k] / values.sum())


def test_whitening_of_few_or_no_vectors(spark, embeddings):
    one = whitening.whiten(embeddings.where("vec_id = 3")).collect()
    assert len(one) == 8 and all(r.whitened is None and r.explained is None and r.deviation == 0 for r in one)
    assert whitening.whiten(embeddings.limit(0)).count() == 0
    huge = spark.createDataFrame([(1, [3e38, 0.0]), (2, [-3e38, 1.0]), (3, [0.5])], "vec_id int, embedding array<float>")
    assert whitening.whiten(huge).count() == 6


def coded_directly(rows):
    """Codes, errors and entries by measuring every distance in every round."""
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    x = np.floor(np.array([r[1] for r in rows]) * 4096).astype(np.int64).reshape(len(rows), 8, -1)
    books = x[:16].transpose(1, 0, 2).copy()
    for left in range(6, -1, -1):
        distance = ((x[:, :, None] - books) ** 2).sum(axis=3)
        code = distance.argmin(axis=2)
        for part, entry in itertools.product(range(8), range(books.shape[1])):
            mine = x[code[:, part] == entry, part]
            if left and len(mine):
                books[part, entry] = mine.sum(axis=0) // len(mine)
    return [(r[0], r[2], c.astype(np.uint8).tobytes().hex(), int(d))
            for r, c, d in zip(rows, code, distance.min(axis=2).sum(axis=1))], books


@pytest.mark.parametrize("rows_kept", ["true", "vec_id < 9"])
def test_codes_equal_those_of_measuring_every_distance(embeddings, rows_kept):
    some = embeddings.where(rows_kept)
    coded, books = vector_codes.encode_vectors(some)
    expected, direct = coded_directly(usable(some))
    assert sorted(map(tuple, coded.collect()), key=repr) == sorted(expected, key=repr)
    assert np.array_equal(books, direct)


def test_codes_of_an_empty_table(embeddings):
    coded, books = vector_codes.encode_vectors(embeddings.limit(0))
    assert coded.count() == 0 and books.size == 0


def test_group_totals_keep_nulls_together(spark):
    rows = [(i, i % 3 or None, 1) for i in range(30)] + [(99, 7, 5)]
    df = vector_codes.with_group_total(spark.createDataFrame(rows, "i int, label int, error bigint"), "label", "error", "total")
    assert {(r.label, r.total) for r in df.collect()} == {(None, 10), (1, 10), (2, 10), (7, 5)} and df.count() == 31


def test_short_lists_leave_out_no_nearest_entry():
    rng = np.random.default_rng(2)
    points, entries = rng.integers(-20, 20, (4000, 3)), rng.integers(-20, 20, (16, 3))
    order = np.argsort(vector_codes.hilbert_keys(points), kind="stable")
    blocks = points[order].reshape(-1, vector_codes.BLOCK, 3)
    lists = vector_codes.short_lists(blocks.min(axis=1), blocks.max(axis=1), entries)
    closest = ((blocks[:, :, None] - entries) ** 2).sum(axis=3)
    assert (lists[:, None] | (closest > closest.min(axis=2, keepdims=True))).all()
    assert lists.mean() < 0.5


def test_steps_along_the_hilbert_curve_are_short():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    walk = grid[np.argsort(vector_codes.hilbert_keys(grid))]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_stored_tables_through_the_queries(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    white = whitening.whitening_query(spark, folder)
    assert white.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    rows = usable(spark.read.parquet(f"{folder}/embeddings.parquet"))
    assert white.count() == 8 * len(rows) and not white.where("abs(identity_error) > 0.0001 or deviation is null").count()
    expected, books = coded_directly(rows)
    found = vector_codes.vector_codes_query(spark, folder)
    assert sorted((r.vec_id, r.code, r.error) for r in found.collect()) == [(i, c, e) for i, _, c, e in expected]
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    assert [r[0] for r in found.select("codebooks_sha256").distinct().collect()] == [digest]
    text = main_text.main_text_query(spark, folder)
    assert text.columns == ["page_id", "url", "text", "n_chars"]
    assert text.where(F.length("text") != F.col("n_chars")).count() == 0 and text.where("text = ''").count() == 0

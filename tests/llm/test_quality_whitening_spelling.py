"""Quality scores by held-out accuracy, whitening against NumPy and spelling variants by brute force, on rows built here."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from fieldcast.llm.quality import gram_buckets, score_quality
from fieldcast.llm.spelling import disjoint_pair, spelling_variants
from fieldcast.llm.whitening import eigenvalues_above, leading_eigenpairs, whiten

WORDS = "river stone maple cloud amber field quiet north paper glass iron seven lake wind oak salt ember moss".split()


def test_quality_is_learned_from_labelled_texts(spark):
    random = np.random.default_rng(1)

    def text(good: bool) -> str:
        words = random.choice(WORDS, 40)
        return " ".join(words) + "." if good else " | ".join(words[:20]) + " !!! " + " ".join(words[20:])

    quality = [int(i % 3 > 0) for i in range(600)]
    texts = [text(bool(q)) for q in quality] + [None, "", "word " * 400_000]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], "doc_id long, text string, good string, grams string")
    labels = spark.createDataFrame([(i, q) for i, q in enumerate(quality)] + [(602, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in score_quality(docs, labels).collect()}
    assert len(got) == 603
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    assert all(got[i].predicted == q for i, q in enumerate(quality) if got[i].held_out)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got.values())
    assert got[600].score == got[601].score


def test_quality_without_anything_to_learn(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    for rows in ([], [(1, 1)], [(1, None)]):
        labels = spark.createDataFrame(rows, "doc_id long, quality int")
        assert [r.score for r in score_quality(docs, labels).collect()] == [0.5] * 3
    assert score_quality(docs.limit(0), labels).count() == 0


def test_blocks_of_a_long_text_lose_no_gram(monkeypatch):
    text = " ".join(WORDS).encode()
    whole = gram_buckets(text)
    monkeypatch.setattr("fieldcast.llm.quality.BLOCK_BYTES", 7)
    assert np.array_equal(gram_buckets(text), whole)


def test_counts_and_eigenpairs_equal_numpy():
    random = np.random.default_rng(2)
    turned = np.linalg.qr(random.standard_normal((12, 12)))[0]
    for values in (np.arange(12.0), np.repeat([5.0, 2.0, 0.0], 4), np.ones(12), np.zeros(12), 10.0 ** -np.arange(12), 1 + 1e-9 * np.arange(12)):
        matrix = (turned * values) @ turned.T
        matrix = (matrix + matrix.T) / 2
        for bound in (-0.5, 0.5, 1.5, 3.3, 20):
            assert eigenvalues_above(matrix, bound) == (values > bound).sum()
        found, vectors = leading_eigenpairs(matrix, 8)
        expected = np.sort(values)[::-1][:8]
        expected = expected[expected > 1e-12 * values.max()]
        assert np.allclose(found, expected, rtol=1e-9, atol=1e-13 * values.max())
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-10)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-10 * max(1, values.max()))
    swap = np.array([[0.0, 1.0], [1.0, 0.0]])
    assert eigenvalues_above(swap, 0.0) == 1


def test_whitened_vectors_equal_numpy(spark):
    random = np.random.default_rng(3)
    x = random.standard_normal((500, 6)) @ random.standard_normal((6, 6)) + 3
    odd = [None, [None] * 6, [1.0, float("nan"), 0.0, 0.0, 0.0, 0.0], [float("inf")] * 6, [], [1.0, 2.0]]
    rows = [(i, v, "clash") for i, v in enumerate([*x.tolist(), x[0].tolist(), *odd])]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string"), most=4).toPandas()
    fitted = np.floor(64 * np.concatenate((x, x[:1]))).astype(int) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert len(got) == 501 * 4 and set(got.n) == {501} and got.identity_error.max() < 1e-9
    for number, part in got.sort_values("vec_id").groupby("component"):
        expected = (fitted - fitted.mean(axis=0)) @ axes[:, -number] / np.sqrt(values[-number])
        assert np.allclose(part.whitened * np.sign(part.whitened.iloc[0] * expected[0]), expected, atol=1e-8)
        assert np.allclose(part.explained, values[-number] / values.sum())
        assert part.deviation.tolist() == ((501 * fitted - fitted.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_whitening_needs_variance(spark):
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]):
        assert whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 0
    got = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], "vec_id long, embedding array<double>")).collect()
    assert sorted(abs(r.whitened) for r in got) == pytest.approx([1, 1])


def variants_one_by_one(rows: list[tuple]) -> dict[str, tuple]:
    """The stated result from every pair of words."""
    counts: Counter[str] = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            counts[word if h % 97 else word[:h % len(word)] + word[h % len(word) + 1:]] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    form, count = {}, {}
    for word in n:
        others = [o for o in n if near(word, o)]
        best = min(others, key=lambda o: (-n[o], o), default=None)
        count[word], form[word] = len(others), best if best and n[best] >= 2 * n[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n[w], count[w], n.get(form[w])) for w in n}


def test_variants_equal_brute_force(spark):
    random = np.random.default_rng(4)
    rows = []
    for i in range(400):
        words = []
        for _ in range(60):
            # A few letters only, so that words are close to each other and repeat bigrams.
            word = "".join(random.choice(list("abé"), int(random.integers(4, 9)), p=[0.6, 0.3, 0.1]))
            words += [word if random.random() < 0.7 else word.upper()] * int(random.integers(1, 4))
        rows.append((i, " ".join(words)))
    rows += [(None, "Same same-same SAME2same"), (401, None), (402, ""), (403, ("aaaaaaaa" * 300 + " ") * 3), (404, ("aaaaaaaa" * 300 + "a ") * 9)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, word string")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs).collect()}
    expected = variants_one_by_one(rows)
    assert sum(e[0] is not None and e[0] != e[1] for e in expected.values()) > 5
    assert got == expected


def test_blocks_cut_no_word(spark, monkeypatch):
    from fieldcast.llm import spelling

    text = "Überall amber, field; " * 20
    monkeypatch.setattr(spelling, "BLOCK_CHARS", 3)
    assert [w for block in spelling.words(text) for w in block] == re.findall("[A-Za-zÀ-ÿ]+", text)
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_cheapest_disjoint_bigrams():
    assert disjoint_pair([(1, 4), (2, 5), (9, 8)]) == [(1, 4), (9, 8)]
    assert disjoint_pair([(5, 2), (1, 3), (7, 4)]) == [(5, 2), (7, 4)]
    assert disjoint_pair([(5, 0), (1, 9), (2, 3)]) == [(2, 3), (1, 9)]

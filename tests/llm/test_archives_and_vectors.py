"""Web archives by round trip and embeddings by brute force, on rows built here."""

from __future__ import annotations

import base64
import hashlib
import io
import zipfile

import numpy as np

from fieldcast.llm.vectors import near_vectors
from fieldcast.llm.warc import DATA, archive_pages, format_record, member_spans, parse_record, unpacked_records

PAGES = "page_id long, url string, html string, record_id string"


def test_pages_survive_archiving(spark):
    html = ["<p>ü</p>\r\n\r\n", "", None, "<p>ü</p>\r\n\r\n", "x" * 3_000_000, "own"]
    rows = [(i, None if i == 1 else f"https://a.example/ü\n{i}", h, "clash") for i, h in enumerate(html)] + [(None, None, "own", "")]
    got = {r.page_id: r for r in archive_pages(spark.createDataFrame(rows, PAGES)).collect()}
    assert len(got) == 7
    for i, text in enumerate(html):
        payload = (text or "").encode()
        assert got[i].payload_bytes == len(payload)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {2: 1, 3: 0, None: 5}
    assert archive_pages(spark.createDataFrame([], PAGES)).count() == 0


def test_package_without_index_is_read_whole():
    import gzip

    data = b"".join(gzip.compress(format_record(str(i), None, b"page %d" % i, None, "2024-01-01T00:00:00Z")) for i in range(3))
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package, package.open(DATA, "w", force_zip64=True) as member:
        member.write(data)
    (start, length), = member_spans(file)
    assert [parse_record(r)["payload"] for r in unpacked_records(file, start, length)] == [b"page 0", b"page 1", b"page 2"]


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    x = np.concatenate([c + rng.normal(scale=0.25, size=(n, 16)) for c, n in zip(centres, [120, *[5] * 39])])
    vectors = [(i, v.tolist(), "clash") for i, v in enumerate(x)]
    copy, n = vectors[7][1], len(vectors)
    odd = [copy, [2 * c for c in copy], None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [], [1.0, 2.0], [2.0, 4.0]]
    vectors += [(n + i, v, "") for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>, node string")).collect()}
    full = np.concatenate((x, [copy, copy]))
    unit = full / np.linalg.norm(full, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    assert [got[i].n_links for i in range(n + 2)] == (linked.sum(axis=1) - 1).tolist()
    label = np.arange(n + 2)
    for _ in range(n):
        label = np.array([label[row].min() for row in linked])
    assert [got[i].component_id for i in range(n + 2)] == label.tolist()
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i in range(n + 2, n + 7))
    assert (got[n + 8].component_id, got[n + 8].n_links, got[n + 8].kept) == (n + 7, 1, False)


def test_pairs_within_one_crowded_topic(spark):
    rng = np.random.default_rng(8)
    n, size = 20_000, 64

    def unit(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    own = unit(rng.normal(size=(n // 2, size)))
    near = unit(own + 0.8 * unit(rng.normal(size=own.shape)))
    x = unit(np.sqrt(0.8) * unit(rng.normal(size=(1, size))) + np.sqrt(0.2) * np.concatenate((own, near)))
    label, links = np.arange(n), np.zeros(n, int)
    pairs = np.concatenate([np.argwhere(x[i:i + 2000] @ x.T >= 0.95) + (i, 0) for i in range(0, n, 2000)])
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    np.add.at(links, pairs[:, 0], 1)
    before = None
    while not np.array_equal(before, label):
        before = label.copy()
        np.minimum.at(label, pairs[:, 0], before[pairs[:, 1]])
    assert links.sum() > n // 4
    table = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    got = near_vectors(table).toPandas().sort_values("vec_id")
    assert got.n_links.tolist() == links.tolist() and got.component_id.tolist() == label.tolist()

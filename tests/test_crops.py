"""Crop-photo jobs: hand-worked cases, decoding of test-built images and laws."""

from __future__ import annotations

import hashlib
import struct
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldcast import jobs
from fieldcast.functions.text import normalize_label, url_file_name
from fieldcast.operators import imaging
from fieldcast.plans import classifier as clf
from fieldcast.plans import crops as cr
from tests.compare import spark_to_pandas
from tests.conftest import tables_dir


def _png(width: int, height: int, grey: bool = False, filt: int = 0) -> bytes:
    """A small made-up PNG with a gradient, each row stored with filter ``filt``."""
    ch = 1 if grey else 3
    px = (np.arange(height * width * ch).reshape(height, width * ch) * 7 % 256).astype(np.uint8)
    rows = []
    prev = np.zeros(width * ch, dtype=np.int64)
    for y in range(height):
        line = px[y].astype(np.int64)
        if filt == 2:
            enc = (line - prev) & 0xFF
        elif filt == 1:
            left = np.concatenate([np.zeros(ch, dtype=np.int64), line[:-ch]])
            enc = (line - left) & 0xFF
        else:
            enc = line
        rows.append(bytes([filt]) + enc.astype(np.uint8).tobytes())
        prev = line

    def chunk(t, d):
        return struct.pack(">I", len(d)) + t + d + struct.pack(">I", zlib.crc32(t + d) & 0xFFFFFFFF)
    ihdr = struct.pack(">IIBBBBB", width, height, 8, 0 if grey else 2, 0, 0, 0)
    return (imaging.PNG_SIGNATURE + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(b"".join(rows)))
            + chunk(b"IEND", b""))


def _bmp(width: int, height: int) -> bytes:
    """A small made-up 24-bit BMP."""
    stride = (width * 24 + 31) // 32 * 4
    pixels = bytes((x * 3 + y) % 256 for y in range(height) for x in range(stride))
    header = struct.pack("<2sIHHI", b"BM", 54 + len(pixels), 0, 0, 54)
    dib = struct.pack("<IiiHHIIiiII", 40, width, height, 1, 24, 0, len(pixels), 0, 0, 0, 0)
    return header + dib + pixels


def _memory_meter(images: int):
    """For use in one task: takes how many images are in hand, returns the MB of Python objects made since its first call.

    It stops measuring after ``images`` images.
    """
    seen = [0]

    def held(n: int) -> int:
        import tracemalloc

        if not seen[0]:
            tracemalloc.start()
        seen[0] += n
        mb = tracemalloc.get_traced_memory()[0] >> 20
        if seen[0] >= images:
            tracemalloc.stop()
        return mb
    return held


@pytest.mark.parametrize("filt", [0, 1, 2])
def test_png_roundtrip(filt):
    arr = imaging.decode(_png(7, 5, filt=filt))
    assert arr.shape == (5, 7, 3)
    want = (np.arange(5 * 21).reshape(5, 21) * 7 % 256).astype(np.uint8).reshape(5, 7, 3)
    assert (arr == want).all()
    assert imaging.decode(_png(4, 3, grey=True)).shape == (3, 4, 3)


def test_truncated_and_foreign_bytes_rejected():
    for bad in [_png(8, 8)[:-20], _bmp(9, 4)[:-5], b"", b"RIFF\x00\x00\x00\x00WEBPVP8 ", b"notes"]:
        with pytest.raises(imaging.DecodeError):
            imaging.decode(bad)
    assert imaging.decode(_bmp(9, 4)).shape == (4, 9, 3)


def test_orientation_and_crop_box():
    assert imaging.oriented_size(641, 480, 6) == (480, 641)
    assert imaging.oriented_size(641, 480, None) == (641, 480)
    assert imaging.crop_box(641, 480) == (80, 0, 560, 480)
    assert imaging.crop_box(3, 6) == (0, 1, 3, 4)
    img = np.arange(2 * 3 * 3).reshape(2, 3, 3).astype(np.uint8)
    assert imaging.orient(img, 6).shape == (3, 2, 3)
    assert (imaging.orient(img, 6)[0, -1] == img[0, 0]).all()
    px, w, h = imaging.normalize(_png(20, 12), 1, 16)
    assert px.shape == (16, 16, 3) and (w, h) == (20, 12)


def test_label_and_url_rules(spark):
    df = spark.createDataFrame([(" Garbanzo-Beans ",), ("_alfalfa",), ("\tLucerne",)], "x string")
    assert [r[0] for r in df.select(normalize_label(F.col("x"))).collect()] == ["garbanzo beans", " alfalfa", "lucerne"]
    urls = ["http://h.example/p/a.JPEG?x=1.png", "https://h.example/a.tar.gz#f", "http://h.example/a b.png",
            "http://h.example/p/a", "http://h.example/.png", "http://h.example"]
    u = spark.createDataFrame([(i, x) for i, x in enumerate(urls)], "id long, url string")
    got = [r[0] for r in u.orderBy("id").select(url_file_name(F.col("id"), F.col("url"))).collect()]
    assert got == ["0.JPEG", "1.gz", "2.png", "3.jpg", "4.jpg", "5.jpg"]


def test_alias_join_picks_first_alias(spark):
    aliases = spark.read.parquet(f"{tables_dir('sf0.01')}/class_aliases.parquet")
    folders = spark.createDataFrame([("Lucerne",), ("chickpea",), ("chickpeas",)], "folder string")
    got = {r.class_name: r.folder for r in cr.class_alias_join(folders, aliases).collect()}
    assert got == {"alfalfa": "Lucerne", "garbanzo": "chickpea"}
    with pytest.raises(cr.MissingClassError, match="Lucerne"):
        cr.class_alias_join(spark.createDataFrame([("Lucerne",)], "folder string"), aliases)


@pytest.mark.parametrize("n,want", [(1, (0, 0, 1)), (3, (2, 0, 1)), (10, (7, 1, 2)), (90, (62, 13, 15)),
                                    (100, (70, 15, 15))])
def test_stratified_sizes(spark, n, want):
    files = spark.createDataFrame([(f"p{i:04d}", "c") for i in range(n)], "path string, class_name string")
    got = spark_to_pandas(cr.stratified_split(files))
    sizes = tuple(int((got.split == s).sum()) for s in ("train", "val", "test"))
    assert sizes == want
    again = spark_to_pandas(cr.stratified_split(files.repartition(4)))
    assert got.sort_values("path").split.tolist() == again.sort_values("path").split.tolist()
    for s in ("train", "val", "test"):
        idx = sorted(got[got.split == s].split_index)
        assert idx == list(range(len(idx)))


def test_split_fraction_check(spark):
    files = spark.createDataFrame([("p", "c")], "path string, class_name string")
    with pytest.raises(ValueError):
        cr.stratified_split(files, 0.7, 0.2, 0.2)


def test_duplicates_match_python(spark):
    raw = pd.read_parquet(f"{tables_dir('sf0.1')}/image_files.parquet")
    raw = raw[raw.length > 0]
    groups = raw.groupby(raw.content.map(lambda b: hashlib.sha256(bytes(b)).hexdigest())).path.apply(sorted)
    want = {g[0]: len(g) for g in groups if len(g) > 1}
    got = spark_to_pandas(jobs.duplicate_images(spark, tables_dir("sf0.1")))
    assert dict(zip(got.first_path, got.n_copies)) == want
    assert all(list(p) == sorted(p) for p in got.paths)


def test_crop_boxes_match_decoder(spark):
    raw = pd.read_parquet(f"{tables_dir('sf0.01')}/image_files.parquet")
    want = {}
    for p, c, o in zip(raw.path, raw.content, raw.exif_orientation):
        try:
            w, h = imaging.oriented_size(*imaging.image_size(c), None if pd.isna(o) else o)
            want[p] = (w, h, *imaging.crop_box(w, h))
        except imaging.DecodeError:
            pass
    got = spark_to_pandas(jobs.image_crop_boxes(spark, tables_dir("sf0.01")))
    assert {r.path: (r.width, r.height, r.left, r.top, r.right, r.bottom) for r in got.itertuples()} == want


def test_download_plan_rules(spark):
    # Made-up observation rows for the test.
    obs = spark.createDataFrame(
        [(3, " http://h.example/a.PNG "), (1, "http://h.example/x"), (1, "http://h.example/y.jpg"),
         (2, None), (4, "  "), (5, "http://h.example/b.png"), (5, "http://h.example/c.png")],
        "id long, image_url string")
    plan = {r.file_name: (r.id, r.url) for r in cr.download_plan(obs).collect()}
    assert plan == {"3.PNG": (3, "http://h.example/a.PNG"), "1.jpg": (1, "http://h.example/x"),
                    "5.png": (5, "http://h.example/b.png")}
    done = spark.createDataFrame([("1.jpg",)], "file_name string")
    assert sorted(cr.download_plan(obs, done).toPandas().file_name) == ["3.PNG", "5.png"]
    assert sorted(cr.download_plan(obs, limit=2).toPandas().file_name) == ["1.jpg"]


def test_download_then_rerun_plans_nothing(spark, scratch):
    obs = spark.createDataFrame([(1, "http://h.example/a.png"), (2, "http://h.example/b.bmp"),
                                 (3, "http://h.example/fail.png")], "id long, image_url string")

    def fake(url):
        # Made-up bytes for the test; one URL fails.
        if "fail" in url:
            raise OSError("refused")
        return url.encode()
    target = f"{scratch}/photos"
    res = spark_to_pandas(cr.fetch_images(cr.download_plan(obs), target, fake, partitions=2))
    assert sorted(res.status) == ["failed", "ok", "ok"]
    left = cr.download_plan(obs, cr.files_present(spark, target)).toPandas()
    assert left.file_name.tolist() == ["3.png"]


def test_classifier_laws(spark):
    d = tables_dir("sf0.1")
    preds = spark_to_pandas(jobs.train_crop_classifier(spark, d))
    split = spark_to_pandas(jobs.stratified_split(spark, d))
    test_paths = set(split[split.split == "test"].path)
    assert set(preds.path) <= test_paths
    assert preds.probability.between(0, 1).all()
    if len(preds) >= 20:
        assert ((preds.probability >= 0.5).astype(int) == preds.label).mean() >= 0.75


def test_prediction_decoding(spark):
    vocab = spark.createDataFrame([(0, "alfalfa"), (1, "garbanzo")], "class_index int, class_name string")
    scored = spark.createDataFrame([("a", 0.5), ("b", 0.2), ("c", 0.9)], "image string, raw_probability_class_1 double")
    got = {r.image: (r.predicted_label, round(r.confidence, 9)) for r in clf.decode_predictions(scored, vocab).collect()}
    assert got == {"a": ("garbanzo", 0.5), "b": ("alfalfa", 0.8), "c": ("garbanzo", 0.9)}


def test_prepared_pixels_do_not_pile_up(spark):
    """A task holds the pixels of few images, however many small files come in one Arrow batch."""
    held = _memory_meter(1000)
    files = spark.range(0, 1000, 1, 1).select(F.col("id").cast("string").alias("path"), F.lit(b"made up").alias("content"),
                                              F.lit(1).alias("exif_orientation"))
    got = cr.normalize_images(files, decoder=lambda _: np.zeros((1, 1 + held(1), 3), np.uint8)).drop("pixels").collect()
    assert sorted(int(r.path) for r in got) == list(range(1000))
    assert max(r.original_width for r in got) < 25


def test_dataset_pixels_do_not_pile_up(spark):
    """Images keep their own class and output path, and a task holds the pixels of few of them."""
    held = _memory_meter(1000)
    rows = spark.range(0, 1000, 1, 1).select(F.col("id").cast("string").alias("path"), F.lit(b"made up").alias("content"),
                                             F.lit(1).alias("exif_orientation"))
    split = rows.select("path", F.concat(F.lit("c"), "path").alias("class_name"), F.lit("train").alias("split"),
                        F.col("path").cast("long").alias("split_index"))
    images = cr.image_dataset(rows, split.coalesce(1), decoder=lambda _: np.zeros((1, 1 + held(1), 3), np.uint8))
    got = images.drop("pixels").collect()
    assert {(r.class_name, r.output_path) for r in got} == {(f"c{i}", f"train/c{i}/c{i}_{i:04d}.jpg") for i in range(1000)}
    assert all(r.class_name == f"c{r.source_path}" for r in got)
    assert max(r.original_width for r in got) < 25


def test_dataset_is_written_from_small_batches(spark, scratch):
    """A task holds few of the made-up photo files, 140 MB in all, at a time."""
    held = _memory_meter(700)
    rows = spark.range(0, 700, 1, 1).select(F.col("id").cast("string").alias("path"), F.expr("cast(repeat('x', 200000) as binary)").alias("content"),
                                            F.lit(1).alias("exif_orientation"))
    split = rows.select("path", F.lit("c").alias("class_name"), F.lit("train").alias("split"), F.col("path").cast("long").alias("split_index"))
    images = cr.image_dataset(rows, split.coalesce(1), decoder=lambda _: np.zeros((1, 1 + held(1), 3), np.uint8))
    out = cr.write_image_dataset(images, f"{scratch}/dataset")
    got = spark.read.parquet(out["images"]).select("source_path", "original_width").collect()
    assert sorted(int(r.source_path) for r in got) == list(range(700))
    assert max(r.original_width for r in got) < 50


def test_pixels_do_not_pile_up_on_their_way_to_the_backbone(spark):
    """The made-up images are as bright as the preparing task's memory is large, and the backbone returns that."""
    held = _memory_meter(1000)
    files = spark.range(0, 1000, 1, 1).select(F.col("id").cast("string").alias("path"), F.lit(b"made up").alias("content"),
                                              F.lit(1).alias("exif_orientation"))
    images = cr.normalize_images(files, decoder=lambda _: np.full((1, 1, 3), held(1), np.uint8))
    got = clf.embed_images(images, lambda batch: batch[:, 0, 0, :1]).collect()
    assert sorted(int(r.path) for r in got) == list(range(1000))
    assert max(r.embedding[0] for r in got) < 25


def test_backbone_holds_few_pixels_as_doubles():
    import tracemalloc

    net, batch = clf.random_feature_backbone(), np.zeros((64, 160, 160, 3), np.uint8)
    tracemalloc.start()
    try:
        assert net(batch).shape == (64, clf.EMBED_DIM)
        assert tracemalloc.get_traced_memory()[1] < 8 << 20
    finally:
        tracemalloc.stop()


def test_embedding_takes_images_in_small_batches(spark, scratch, monkeypatch):
    """The backbone returns how many images it was given; larger Arrow batches would give it 64."""
    monkeypatch.setattr(clf, "random_feature_backbone", lambda: lambda batch: np.full((len(batch), 1), len(batch)))
    (spark.range(0, 200, 1, 1).select(F.col("id").cast("string").alias("path"), F.lit(_bmp(7, 5)).alias("content"),
                                      F.lit(1).alias("exif_orientation")).write.parquet(f"{scratch}/image_files.parquet"))
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    got = jobs.embed_images(spark, scratch).collect()
    assert sorted(int(r.path) for r in got) == list(range(200))
    assert max(r.embedding[0] for r in got) <= cr.IMAGES_AT_ONCE < 64
    assert spark.conf.get(setting) == before


def test_embedding_is_deterministic_and_incremental(spark):
    d = tables_dir("sf0.001")
    files = spark.read.parquet(f"{d}/image_files.parquet")
    norm = cr.normalize_images(files).persist()
    first = spark_to_pandas(clf.embed_images(norm)).sort_values("path")
    second = spark_to_pandas(clf.embed_images(norm)).sort_values("path")
    assert np.allclose(np.stack(first.embedding), np.stack(second.embedding))
    existing = spark.createDataFrame(first.head(3)[["path", "backbone", "embedding", "computed_at"]])
    rest = clf.embed_images(norm, existing=existing).count()
    assert rest == len(first) - 3


def test_image_dataset_and_split_count_laws(spark):
    d = tables_dir("sf0.1")
    manifest = spark_to_pandas(jobs.image_dataset(spark, d))
    assert manifest.output_path.is_unique
    counts = spark_to_pandas(jobs.split_counts(spark, d))
    assert len(counts) == 2 * 3
    split = spark_to_pandas(jobs.stratified_split(spark, d))
    raw = pd.read_parquet(f"{d}/image_files.parquet")
    decodable = set()
    for p, c in zip(raw.path, raw.content):
        try:
            imaging.decode(c)
            decodable.add(p)
        except imaging.DecodeError:
            pass
    for cls, g in split.groupby("class_name"):
        got = counts[counts.class_name == cls]
        assert got.planned.sum() == len(g)
        assert got.written.sum() == len(set(g.path) & decodable)
    per = manifest.groupby(["class_name", "split"]).size()
    for r in counts.itertuples():
        assert per.get((r.class_name, r.split), 0) == r.written


def test_labelled_scan_missing_splits(spark, scratch):
    d = tables_dir("sf0.01")
    files = spark.read.parquet(f"{d}/image_files.parquet")
    root = cr.RAW_PHOTO_ROOT
    scan = cr.image_file_scan(files, root)
    picked = cr.class_alias_join(scan.select("folder"), spark.read.parquet(f"{d}/class_aliases.parquet"))
    split = cr.stratified_split(cr.class_files(scan, picked))
    train_only = split.where(F.col("split") == "train")
    out = cr.write_image_dataset(cr.image_dataset(files, train_only), f"{scratch}/ds")
    vocab = cr.class_vocabulary(split)
    got = cr.labelled_image_scan(spark, out["images"], "train", vocab).toPandas()
    assert len(got) > 0 and set(got.height) == {160} and set(got.channels) == {3}
    assert cr.labelled_image_scan(spark, out["images"], "test", vocab).count() == 0
    with pytest.raises(FileNotFoundError):
        cr.labelled_image_scan(spark, f"{scratch}/nothing", "train", vocab)


def test_photo_bytes_stay_out_of_shuffles(spark):
    d = tables_dir("sf0.001")
    for job in (jobs.duplicate_images, jobs.image_intake_audit, jobs.split_counts):
        plan = job(spark, d)._jdf.queryExecution().executedPlan().toString().splitlines()
        # An exchange carries what the node below it puts out.
        carried = [below for line, below in zip(plan, plan[1:]) if "Exchange" in line]
        assert carried and not any("content#" in c or "pixels#" in c for c in carried)


def test_classifier_history_and_saved_model(spark, scratch):
    rng = np.random.default_rng(3)
    rows = [(str(i), "train" if i % 4 else "val", int(x[0] > 0.2), x.tolist())
            for i, x in enumerate(rng.normal(size=(400, 4)) * [1, 5, 0, 1] + [0, 0, 3, 0])]
    examples = spark.createDataFrame(rows, "path string, split string, label int, embedding array<float>")
    model = clf.fit_classifier(examples)
    curve = clf.learning_history(spark, model).toPandas()
    assert len(curve) == 100 and set(curve[curve.split == "train"].n) == {300} and set(curve[curve.split == "val"].n) == {100}
    loss = curve[curve.split == "train"].sort_values("epoch").loss.to_numpy()
    assert loss[-1] < loss[0] and curve.accuracy.iloc[-1] > 0.9
    vocab = spark.createDataFrame([(0, "a"), (1, "b")], "class_index int, class_name string")
    loaded, _ = clf.load_classifier(spark, clf.save_classifier(model, vocab, f"{scratch}/classifier"))
    scored = clf.class_one_probability(loaded, examples.where("split = 'val'"))
    got, last = clf.evaluate(scored, "val").first(), curve[(curve.epoch == 50) & (curve.split == "val")].iloc[0]
    assert np.isclose(got.log_loss, last.loss, rtol=1e-6) and np.isclose(got.accuracy, last.accuracy)


def test_evaluation_by_hand(spark):
    rows = spark.createDataFrame([(1, 0.8), (0, 0.5), (0, 0.2), (1, 1.0)], "label int, probability double")
    got = clf.evaluate(rows).first()
    assert (got.split, got.n, got.accuracy) == ("test", 4, 0.75)
    assert np.isclose(got.log_loss, -(2 * np.log(0.8) + np.log(0.5) + np.log(1 - 1e-7)) / 4)

"""Raw photos of several formats, encoded here with Java's image library, through decoding and labelling."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldcast import jobs
from fieldcast.plans import photos as ph
from tests.conftest import tables_dir

PHOTOS = "path string, content binary, exif_orientation int"


def encoded(spark, pixels: np.ndarray, kind: str) -> bytes:
    """RGB pixels as a file of the named format."""
    jvm = spark.sparkContext._jvm
    height, width, _ = pixels.shape
    image = jvm.java.awt.image.BufferedImage(width, height, 1)
    for y, row in enumerate(pixels.tolist()):
        for x, (r, g, b) in enumerate(row):
            image.setRGB(x, y, r << 16 | g << 8 | b)
    out = jvm.java.io.ByteArrayOutputStream()
    assert jvm.javax.imageio.ImageIO.write(image, kind, out)
    return bytes(out.toByteArray())


@pytest.fixture(scope="module")
def scene() -> np.ndarray:
    y, x = np.mgrid[0:24, 0:32]
    return np.stack((40 + 6 * x, 30 + 8 * y, np.full_like(x, 90)), axis=2).astype(np.uint8)


def test_all_formats_give_the_same_picture(spark, scene):
    files = {kind: encoded(spark, scene, kind) for kind in ("png", "bmp", "tiff", "jpg")}
    jpeg = files["jpg"]
    preview = jpeg[:2] + b"\xff\xe1" + (len(jpeg) + 2).to_bytes(2, "big") + jpeg + jpeg[2:]  # with an embedded preview picture
    rows = [(f"photo {k}.webp", v, None) for k, v in files.items()] + [
        ("turned", jpeg, 6), ("preview", preview, None), ("cut", jpeg[:-40], None), ("cut behind preview", preview[:-40], None), ("half tiff", files["tiff"][:200], None),
        ("no picture", b"\xff\xd8\xff\xe0 notes", None), ("empty", b"", None), ("text", b"notes", None)]
    got = {r.path: r for r in ph.normalize_photos(spark.createDataFrame(rows, PHOTOS)).collect()}
    assert {p for p, r in got.items() if r.status != "ok"} == {"cut", "cut behind preview", "half tiff", "no picture", "empty", "text"}

    def picture(path: str) -> np.ndarray:
        return np.frombuffer(got[path].pixels, np.uint8).reshape(160, 160, 3).astype(int)

    exact = picture("photo png.webp")
    assert np.array_equal(exact, picture("photo bmp.webp")) and np.array_equal(exact, picture("photo tiff.webp"))
    assert np.abs(exact - picture("photo jpg.webp")).mean() < 4 and np.array_equal(picture("photo jpg.webp"), picture("preview"))
    assert np.abs(np.rot90(exact, -1) - picture("turned")).mean() < 6
    assert (got["turned"].original_width, got["turned"].original_height) == (24, 32)


def test_new_photos_get_labels(spark, scene):
    tables = tables_dir("sf0.01")
    listing = spark.read.parquet(f"{tables}/image_files.parquet")
    known = listing.where("path like '%/alfalfa/%'").limit(3).select("path", "content", "exif_orientation")
    new = spark.createDataFrame([("a.jpg", encoded(spark, scene, "jpg"), None), ("b", encoded(spark, scene, "jpg"), None), ("c", b"", 1)], PHOTOS)
    got = {r.image: r for r in jobs.classify_new_photos(spark, tables, new.union(known)).collect()}
    assert len(got) == 6 and got["a.jpg"].status == "ok" and got["a.jpg"].predicted_label in ("alfalfa", "garbanzo")
    assert got["a.jpg"].raw_probability_class_1 == pytest.approx(got["b"].raw_probability_class_1, abs=1e-6)
    assert list(got["c"])[1:] == ["undecodable", None, None, None]
    whole = jobs.classify_new_photos(spark, tables).where(F.col("image").isin([p for p in got if "/" in p])).collect()
    assert all(r.status == got[r.image].status for r in whole)
    assert all(r.raw_probability_class_1 == pytest.approx(got[r.image].raw_probability_class_1, abs=1e-6) for r in whole if r.status == "ok")


def test_photos_reach_the_backbone_in_small_batches(spark, scene):
    """The backbone refuses more images at once than fit a small batch; the photos lie in one partition."""
    def backbone(batch: np.ndarray) -> np.ndarray:
        if len(batch) > 54:
            raise ValueError(f"{len(batch)} images at once")
        return batch[:, 0, 0, :2].astype(float)

    light, dark = (F.lit(encoded(spark, p, "bmp")) for p in (scene, scene // 4))
    photos = spark.range(0, 200, 1, 1).select(F.col("id").cast("string").alias("path"), F.when(F.col("id") % 2 == 0, light).otherwise(dark).alias("content"),
                                              F.lit(1).alias("exif_orientation"))
    labelled = photos.select("*", F.when(F.col("path") % 2 == 0, "light").otherwise("dark").alias("class_name"), F.lit("train").alias("split"))
    vocabulary = spark.createDataFrame([(0, "dark"), (1, "light")], "class_index int, class_name string")
    got = ph.classify_photos(photos, labelled, vocabulary, backbone)[0].collect()
    assert {(int(r.image), r.predicted_label) for r in got} == {(i, "dark" if i % 2 else "light") for i in range(200)}

"""From raw photo files to crop labels, JPEG and TIFF included, without stored embeddings.

The built-in decoder reads PNG and BMP bytes. Spark's image source reads the
other formats, but only from files, so those photos are first written to the
work folder.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcast.operators.imaging import DecodeError
from fieldcast.plans import classifier as clf
from fieldcast.plans.crops import IMAGES_AT_ONCE, normalize_images
from fieldcast.session import materialize, new_output_dir, ship_package, small_batches
from fieldcast.sources.files import open_folder

#: First bytes, in hexadecimal, of the formats left to the image source: JPEG and both byte orders of TIFF.
SOURCE_SIGNATURES = ["FFD8FF", "49492A00", "4D4D002A"]


def needs_image_source(content: Column) -> Column:
    """Whether the bytes are of a format that the image source decodes; names and suffixes don't matter."""
    start = F.hex(F.substring(content, 1, 4))
    return F.coalesce(F.array_contains(F.transform(F.array(*map(F.lit, SOURCE_SIGNATURES)), lambda s: F.startswith(start, s)), True), F.lit(False))


def is_whole(data: bytes) -> bool:
    """Whether a JPEG reaches its end marker; the image source would fill the missing part with grey.

    Within the compressed pixels the marker's first byte never stands alone, so a
    marker behind their start is the real one, not that of an embedded preview.
    """
    if not data.startswith(b"\xff\xd8"):
        return True
    at = 2
    while at + 4 <= len(data) and data[at] == 0xFF:
        kind, length = struct.unpack(">xBH", data[at:at + 4])
        if kind == 0xDA:
            return data.find(b"\xff\xd9", at + 2 + length) >= 0
        at += 1 if kind == 0xFF else 2 + length
    return False


def write_photos(photos: DataFrame, folder: str) -> DataFrame:
    """Write every complete photo to a file named after its path's hash; returns (path, exif_orientation, file).

    A task that runs again writes the same files again.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = open_folder(folder)
        for rows in batches:
            for name, content in zip(rows["file"], rows["content"]):
                if is_whole(content):
                    with filesystem.open_output_stream(f"{root}/{name}") as file:
                        file.write(content)
            yield rows[["path", "exif_orientation", "file"]]

    ship_package(photos.sparkSession)
    named = photos.select("path", "exif_orientation", F.sha2("path", 256).alias("file"), "content")
    return materialize(named.mapInPandas(run, "path string, exif_orientation int, file string"))


def source_pixels(data: bytes | None) -> np.ndarray:
    """RGB pixels from the image source's bytes behind their height, width and channels."""
    if data is None:
        raise DecodeError("the image source can't read the file")
    height, width, channels = struct.unpack(">III", data[:12])
    pixels = np.frombuffer(data, np.uint8, offset=12).reshape(height, width, channels)
    return np.repeat(pixels, 3, axis=2) if channels == 1 else pixels[:, :, 2::-1]


def normalize_photos(photos: DataFrame) -> DataFrame:
    """:func:`fieldcast.plans.crops.normalize_images` for JPEG, TIFF, PNG and BMP photos alike.

    ``photos`` has distinct paths, content and exif_orientation. Empty, truncated and other
    files get status 'undecodable'.
    """
    spark, other = photos.sparkSession, needs_image_source(F.col("content"))
    folder = new_output_dir(spark, "photos-to-decode")
    written = write_photos(photos.where(other), folder)
    direct = normalize_images(photos.where(~other))
    open_folder(folder)  # there may have been nothing to write
    images = (spark.read.format("image").option("ignoreCorruptFiles", True).load(folder)
              .select(F.element_at(F.split("image.origin", "/"), -1).alias("file"), "image.*").where("height > 0"))
    size = F.unhex(F.format_string("%08X%08X%08X", "height", "width", "nChannels"))
    decoded = written.join(images.select("file", F.concat(size, "data").alias("content")), "file", "left")
    return direct.unionByName(normalize_images(decoded, decoder=source_pixels))


def classify_photos(photos: DataFrame, labelled: DataFrame, vocabulary: DataFrame,
                    backbone: Callable[[np.ndarray], np.ndarray] | None = None) -> tuple[DataFrame, clf.CropClassifier]:
    """Label raw photos with a classifier trained on vectors of the same backbone.

    ``labelled`` has the photos to learn from with their class_name and split.
    Returns the classifier and one row per photo: image (its path), status,
    predicted_label, confidence and raw_probability_class_1, null where undecodable.
    """
    def embedded(files: DataFrame) -> DataFrame:
        """(path, embedding) of the decodable files. All vectors are made here, so backbones never mix."""
        with small_batches(files.sparkSession, IMAGES_AT_ONCE):
            return materialize(clf.embed_images(normalize_photos(files), backbone).select("path", "embedding"))

    known = embedded(labelled.where(F.col("split").isin("train", "val")))
    examples = (known.join(labelled.select("path", "class_name", "split"), "path").join(vocabulary, "class_name")
                .select("path", "split", F.col("class_index").alias("label"), "embedding"))
    model = clf.fit_classifier(examples)
    vectors = photos.select("path").join(embedded(photos), "path", "left")
    scored = clf.decode_predictions(clf.class_one_probability(model, vectors, "raw_probability_class_1"), vocabulary)
    ok = F.col("embedding").isNotNull()
    return scored.select(F.col("path").alias("image"), F.when(ok, "ok").otherwise("undecodable").alias("status"), *(
        F.when(ok, F.col(c)).alias(c) for c in ("predicted_label", "confidence", "raw_probability_class_1"))), model

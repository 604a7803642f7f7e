"""Crop-photo preparation: listing, class resolution, splits, decoding and audits.

Splits and numbering work on paths only, so they are cheap at any size; pixels
are touched only by the decode jobs, which run per Arrow batch on executors
with a small pixel helper (:mod:`fieldcast.operators.imaging`).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldcast.functions.hashing import seeded_hash
from fieldcast.functions.text import file_suffix, normalize_label, strip_ws, url_file_name
from fieldcast.operators import imaging, sampling
from fieldcast.session import ship_package, small_batches
from fieldcast.sources.files import open_folder

# File suffixes listed as images, compared lower-cased without the dot.
IMAGE_SUFFIXES = ["jpg", "jpeg", "png", "bmp", "webp", "tif", "tiff"]
SPLITS = ["train", "val", "test"]
IMAGE_SIZE = 160
SPLIT_SEED = 42
#: The folder that holds one folder of raw photos per crop, unless a caller names another.
RAW_PHOTO_ROOT = "file:/srv/fieldphotos/raw/"


class MissingClassError(ValueError):
    """A class has no folder (or no files) to draw images from."""


# ----- listing -------------------------------------------------------------------

def with_path_parts(files: DataFrame, root: str) -> DataFrame:
    """Add folder (first segment below ``root``), file_name and suffix."""
    rel = F.when(F.startswith(F.col("path"), F.lit(root)), F.substring(F.col("path"), len(root) + 1, 1 << 30))
    name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    suffix = F.lower(F.regexp_replace(file_suffix(name), r"^\.", ""))
    return files.withColumns({"folder": F.regexp_extract(rel, r"^([^/]*)/", 1),
                              "file_name": name, "suffix": suffix})


def image_file_scan(files: DataFrame, root: str) -> DataFrame:
    """Files whose name has an image suffix in any letter case; content not inspected."""
    parts = with_path_parts(files.select("path", "length"), root)
    return parts.where(F.col("suffix").isin(IMAGE_SUFFIXES)).select("path", "folder", "file_name", "suffix", "length")


# ----- classes -------------------------------------------------------------------

def class_alias_join(folders: DataFrame, aliases: DataFrame) -> DataFrame:
    """One folder per class: the first alias (by priority) matching a folder's normalised name.

    ``folders`` has a ``folder`` column. Raises :class:`MissingClassError` naming
    the available folders when a class matches nothing.
    """
    f = folders.select("folder").distinct().withColumn("_norm", normalize_label(F.col("folder")))
    a = aliases.select("class_name", "alias", "priority").withColumn("_norm", normalize_label(F.col("alias")))
    matches = a.join(f, "_norm")
    w = Window.partitionBy("class_name").orderBy("priority", "folder")
    picked = (matches.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
              .select("class_name", "folder", "alias", F.col("priority").cast("int")))
    missing = aliases.select("class_name").distinct().join(picked, "class_name", "left_anti")
    absent = sorted(r.class_name for r in missing.collect())
    if absent:
        names = sorted(r.folder for r in f.select("folder").collect())
        raise MissingClassError(f"no folder for class(es) {absent}; available folders: {names}")
    return picked


def check_fractions(train: float, val: float, test: float, tol: float = 1e-6) -> None:
    if abs(train + val + test - 1.0) > tol:
        raise ValueError(f"split fractions must sum to 1, got {train} + {val} + {test}")


def class_files(scan: DataFrame, picked: DataFrame) -> DataFrame:
    """Listed image files of each class's picked folder (nested folders included)."""
    files = scan.join(picked.select("folder", "class_name"), "folder")
    empty = picked.select("class_name").join(files.select("class_name").distinct(), "class_name", "left_anti")
    absent = sorted(r.class_name for r in empty.collect())
    if absent:
        raise MissingClassError(f"no image files for class(es) {absent}")
    return files


def stratified_split(files: DataFrame, train_frac: float = 0.70, val_frac: float = 0.15,
                     test_frac: float = 0.15, seed: int = SPLIT_SEED, max_per_class: int | None = None,
                     class_col: str = "class_name") -> DataFrame:
    """Per class: train gets floor(n*train_frac), val floor(n*val_frac), test the rest.

    Rows are ranked per class by a seeded hash of the path (bucketed exact
    ranks, so a large class still spreads over many tasks). With
    ``max_per_class`` a random cap is applied first. Adds ``split`` and
    ``split_index`` (0-based position of the file within its class and split,
    in the split's random order).
    """
    check_fractions(train_frac, val_frac, test_frac)
    df = files.withColumn("_h", seeded_hash(seed, ["path"], salt="split"))
    ranked = sampling.exact_rank(df, "_h", ["path"], [class_col], rank_col="_rank", size_col="_n")
    if max_per_class is not None:
        ranked = (ranked.where(F.col("_rank") <= max_per_class)
                  .withColumn("_n", F.least(F.col("_n"), F.lit(max_per_class))))
    n = F.col("_n").cast("double")
    n_train = F.floor(n * F.lit(float(train_frac)))
    n_val = F.floor(n * F.lit(float(val_frac)))
    split = (F.when(F.col("_rank") <= n_train, "train")
             .when(F.col("_rank") <= n_train + n_val, "val").otherwise("test"))
    start = (F.when(F.col("_rank") <= n_train, F.lit(0))
             .when(F.col("_rank") <= n_train + n_val, n_train).otherwise(n_train + n_val))
    return (ranked.withColumn("split", split)
            .withColumn("split_index", (F.col("_rank") - 1 - start).cast("long"))
            .drop("_h", "_rank", "_n"))


def class_vocabulary(split_rows: DataFrame) -> DataFrame:
    """Classes present in the train split, alphabetical, indexed from 0 (a handful of rows)."""
    names = split_rows.where(F.col("split") == "train").select("class_name").distinct()
    w = Window.orderBy("class_name")
    return names.select((F.row_number().over(w) - 1).cast("int").alias("class_index"), "class_name")


def output_path(split_col: str = "split", class_col: str = "class_name", index_col: str = "split_index"):
    return F.format_string("%s/%s/%s_%04d.jpg", F.col(split_col), F.col(class_col), F.col(class_col),
                           F.col(index_col))


# ----- decoding --------------------------------------------------------------------

DECODE_SCHEMA = "path string, decoded boolean, width int, height int, error string"


def decode_sizes(files: DataFrame, decoder=None) -> DataFrame:
    """Whether each file decodes completely, and its size after EXIF orientation.

    ``decoder`` optionally replaces the built-in decoder (see
    :func:`fieldcast.operators.imaging.normalize`).
    """
    src = files.select("path", "content", "exif_orientation")
    decode = decoder or imaging.decode

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for path, content, orient in zip(pdf["path"], pdf["content"], pdf["exif_orientation"]):
                try:
                    arr = decode(content)
                    w, h = imaging.oriented_size(arr.shape[1], arr.shape[0], orient)
                    out.append((path, True, w, h, None))
                except imaging.DecodeError as e:
                    out.append((path, False, None, None, str(e)))
            yield pd.DataFrame(out, columns=["path", "decoded", "width", "height", "error"])

    ship_package(files.sparkSession)
    return src.mapInPandas(run, DECODE_SCHEMA)


def image_crop_boxes(files: DataFrame, decoder=None) -> DataFrame:
    """Oriented size and centred square crop box of every decodable file."""
    sizes = decode_sizes(files, decoder).where("decoded")
    side = F.least("width", "height")
    left = F.floor((F.col("width") - side) / 2).cast("int")
    top = F.floor((F.col("height") - side) / 2).cast("int")
    return sizes.select("path", "width", "height", left.alias("left"), top.alias("top"),
                        (left + side).cast("int").alias("right"), (top + side).cast("int").alias("bottom"))


#: Bytes of prepared pixels that a task gathers before it hands them on.
PIXEL_BYTES_AT_ONCE = 4 << 20
#: Images of the usual size that make up so many bytes.
IMAGES_AT_ONCE = PIXEL_BYTES_AT_ONCE // (3 * IMAGE_SIZE ** 2)
NORMALIZE_SCHEMA = ("path string, status string, error string, original_width int, original_height int, "
                    "processed_width int, processed_height int, pixels binary")


def normalize_images(files: DataFrame, size: int = IMAGE_SIZE, decoder=None, keep: Sequence[str] = ()) -> DataFrame:
    """Decode, orient, convert to RGB, centre-crop and resize every file.

    ``pixels`` holds ``size * size * 3`` RGB bytes row by row; files that do
    not decode keep status 'undecodable' and their error text. Columns named in
    ``keep`` pass through, so nothing has to be joined to the pixels later.

    An Arrow batch of small files holds thousands of them, and their pixels take
    far more room than the files, so a task hands its images on in small groups.
    """
    src = files.select("path", "content", "exif_orientation", *keep)
    kept = "".join(f", {c} {src.schema[c].dataType.simpleString()}" for c in keep)
    at_once = max(1, PIXEL_BYTES_AT_ONCE // (3 * size * size))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in (rows[start:start + at_once] for rows in batches for start in range(0, len(rows), at_once)):
            out = []
            for path, content, orient in zip(pdf["path"], pdf["content"], pdf["exif_orientation"]):
                try:
                    px, w, h = imaging.normalize(content, orient, size, decoder)
                    out.append((path, "ok", None, w, h, size, size, px.tobytes()))
                except imaging.DecodeError as e:
                    out.append((path, "undecodable", str(e), None, None, None, None, None))
            done = pd.DataFrame(out, columns=["path", "status", "error", "original_width", "original_height",
                                              "processed_width", "processed_height", "pixels"])
            yield done.assign(**{c: pdf[c].to_numpy() for c in keep})

    ship_package(files.sparkSession)
    return src.mapInPandas(run, NORMALIZE_SCHEMA + kept)


# ----- the prepared dataset --------------------------------------------------------

MANIFEST_COLUMNS = ["source_path", "split", "class_name", "output_path", "original_width",
                    "original_height", "processed_width", "processed_height"]


def image_dataset(files: DataFrame, split_rows: DataFrame, size: int = IMAGE_SIZE, decoder=None) -> DataFrame:
    """Split, numbered and normalised images with their manifest columns.

    Numbering comes from the split (before decoding), so undecodable files
    leave gaps. Returns the manifest columns plus ``pixels`` and ``status``.
    """
    planned = split_rows.select("path", "class_name", "split", output_path().alias("output_path"))
    content = files.select("path", "content", "exif_orientation").join(planned, "path")
    out = normalize_images(content, size, decoder, keep=["class_name", "split", "output_path"])
    return out.select(F.col("path").alias("source_path"), *MANIFEST_COLUMNS[1:], "pixels", "status", "error")


def write_image_dataset(dataset: DataFrame, out_dir: str) -> dict:
    """Write images by split and class, the manifest, the counts and the rejects.

    Layout below ``out_dir``: ``images/status=<s>/split=<s>/class_name=<c>/``
    (Parquet: paths, sizes, channels and pixels), ``manifest/`` (CSV) and
    ``rejects/`` (CSV of undecodable files); the job adds ``counts/`` (see
    :func:`split_counts`). Every photo is decoded once: the two lists are read
    from the written files, without the pixels. ``out_dir`` must be new:
    nothing is deleted or overwritten.
    """
    from fieldcast.sources.files import write_csv

    rows = dataset.withColumnsRenamed({"processed_height": "height", "processed_width": "width"}).withColumn(
        "channels", F.lit(3))
    with small_batches(dataset.sparkSession, IMAGES_AT_ONCE):
        rows.write.partitionBy("status", "split", "class_name").parquet(f"{out_dir}/images")
    written = (dataset.sparkSession.read.schema(rows.schema).parquet(f"{out_dir}/images")
               .withColumnsRenamed({"height": "processed_height", "width": "processed_width"}))
    write_csv(written.where(F.col("status") == "ok").select(*MANIFEST_COLUMNS), f"{out_dir}/manifest")
    write_csv(written.where(F.col("status") != "ok").select("source_path", "split", "class_name", "error"),
              f"{out_dir}/rejects")
    return {"images": f"{out_dir}/images/status=ok", "manifest": f"{out_dir}/manifest", "rejects": f"{out_dir}/rejects"}


def split_counts(classes: DataFrame, split_rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Planned and written images per class and split, zeros included."""
    grid = (classes.select("class_name").distinct()
            .withColumn("split", F.explode(F.array(*[F.lit(s) for s in SPLITS]))))
    planned = split_rows.groupBy("class_name", "split").agg(F.count(F.lit(1)).alias("planned"))
    written = manifest.groupBy("class_name", "split").agg(F.count(F.lit(1)).alias("written"))
    out = grid.join(planned, ["class_name", "split"], "left").join(written, ["class_name", "split"], "left")
    return out.select("class_name", "split", F.coalesce("planned", F.lit(0)).cast("long").alias("planned"),
                      F.coalesce("written", F.lit(0)).cast("long").alias("written"))


def labelled_image_scan(spark, images_dir: str, split: str, vocabulary: DataFrame) -> DataFrame:
    """Read one split of the prepared images back, labelled by class folder.

    A missing train split fails; another missing split yields no rows.
    """
    from pyspark.errors import AnalysisException

    path = f"{images_dir}/split={split}"
    schema = "output_path string, height int, width int, channels int, pixels binary, class_name string"
    try:
        imgs = spark.read.option("basePath", images_dir).parquet(path)
    except AnalysisException as e:
        if split == "train":
            raise FileNotFoundError(f"training split missing: {path}") from e
        return spark.createDataFrame([], schema).select(
            "output_path", "class_name", F.lit(None).cast("int").alias("class_index"), "height", "width", "channels")
    return (imgs.join(vocabulary, "class_name", "left")
            .select("output_path", "class_name", "class_index", "height", "width", "channels"))


def inspection_sample(split_rows: DataFrame, vocabulary: DataFrame, n: int = 9, seed: int = SPLIT_SEED) -> DataFrame:
    """Up to ``n`` random training images (the limit is the point of the job)."""
    train = split_rows.where(F.col("split") == "train")
    pick = train.orderBy(seeded_hash(seed, ["path"], salt="inspect"), "path").limit(n)
    return pick.join(vocabulary, "class_name").select("path", "class_name", "class_index")


# ----- duplicates and audits ----------------------------------------------------------

def content_groups(files: DataFrame) -> DataFrame:
    """Rows with length > 0 and their ``content_key``, equal for identical bytes.

    The key is the length and SHA-256 of the content, computed by the scan, so
    the bytes themselves never travel through a shuffle.
    """
    key = F.concat_ws(":", F.col("length").cast("string"), F.sha2("content", 256))
    return files.where(F.col("length") > 0).select("path", "length", key.alias("content_key"))


def duplicate_images(files: DataFrame, root: str) -> DataFrame:
    """Groups of byte-identical files stored under two or more paths."""
    groups = with_path_parts(content_groups(files), root)
    out = (groups.groupBy("content_key")
           .agg(F.min("path").alias("first_path"), F.count(F.lit(1)).alias("n_copies"),
                F.max("length").alias("length"),
                F.array_sort(F.collect_list("path")).alias("paths"),
                F.array_sort(F.collect_set("folder")).alias("folders"))
           .where(F.col("n_copies") > 1))
    return out.select("first_path", "n_copies", "length", "paths", "folders")


def image_intake_audit(files: DataFrame, root: str, picked: DataFrame | None) -> DataFrame:
    """Per raw folder: files by kind and size, and the class the folder feeds."""
    parts = with_path_parts(files.select("path", "length"), root)
    decodable = decode_sizes(files).select("path", "decoded")
    groups = content_groups(files)
    sizes = groups.groupBy("content_key").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1)
    shared_paths = groups.join(sizes, "content_key").select("path", F.lit(True).alias("_shared"))
    rows = parts.join(decodable, "path", "left").join(shared_paths, "path", "left")
    out = rows.groupBy("folder").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("suffix").isin(IMAGE_SUFFIXES), 1)).alias("image_suffix"),
        F.count(F.when(F.col("decoded"), 1)).alias("decodable"),
        F.count(F.when(F.col("length") == 0, 1)).alias("empty"),
        F.count(F.when(F.col("file_name").startswith(".") | F.col("file_name").startswith("_"), 1)).alias("hidden"),
        F.count(F.when(F.col("_shared"), 1)).alias("shared_content"),
        F.sum("length").alias("bytes"))
    if picked is not None:
        out = out.join(picked.select("folder", "class_name"), "folder", "left")
    else:
        out = out.withColumn("class_name", F.lit(None).cast("string"))
    return out.select("folder", "files", "image_suffix", "decodable", "empty", "hidden", "shared_content",
                      "bytes", "class_name")


# ----- observations and downloads -------------------------------------------------------

def usable_observations(obs: DataFrame) -> DataFrame:
    """Rows with a URL that is not empty after trimming; adds url and file_name."""
    url = strip_ws(F.col("image_url"))
    return (obs.withColumn("url", url).where(F.col("url").isNotNull() & (F.col("url") != ""))
            .withColumn("file_name", url_file_name(F.col("id"), F.col("url"))))


def download_plan(obs: DataFrame, done: DataFrame | None = None, limit: int | None = None) -> DataFrame:
    """Photos still to download: one row per planned file name.

    With ``limit`` only the first candidates by (id, url) are kept, before
    anything else. Names already present (``done``, a ``file_name`` column)
    are skipped; of rows sharing a file name the first by (id, url) wins.
    """
    cand = usable_observations(obs).select("id", "url", "file_name")
    if limit is not None:
        cand = cand.orderBy("id", "url").limit(int(limit))
    if done is not None:
        cand = cand.join(done.select("file_name").distinct(), "file_name", "left_anti")
    # An aggregate, not a ranking window: copies of one name combine map-side,
    # so a name shared by a large share of the rows never sorts in one task.
    first = cand.groupBy("file_name").agg(F.min(F.struct("id", "url")).alias("_f"))
    return first.select("file_name", F.col("_f.id").alias("id"), F.col("_f.url").alias("url"))


def _taxon_key(df: DataFrame) -> DataFrame:
    """Join key treating a NULL taxon as its own group."""
    return df.withColumns({"_tk": F.coalesce(F.col("taxon_name"), F.lit("")),
                           "_tnull": F.col("taxon_name").isNull()})


def observation_audit(obs: DataFrame) -> DataFrame:
    """Per taxon: rows, observations, rows without URL, planned files and name collisions."""
    url = strip_ws(F.col("image_url"))
    base = _taxon_key(obs.withColumn("_no_url", url.isNull() | (url == "")))
    per_taxon = base.groupBy("_tk", "_tnull").agg(
        F.first("taxon_name").alias("taxon_name"),
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("observations"),
        F.count(F.when(F.col("_no_url"), 1)).alias("no_url"))
    usable = _taxon_key(usable_observations(obs))
    name_counts = usable.groupBy("file_name").agg(F.count(F.lit(1)).alias("_k"))
    coll = (usable.join(name_counts, "file_name").groupBy("_tk", "_tnull")
            .agg(F.count(F.when(F.col("_k") > 1, 1)).alias("collisions")))
    plan_rows = download_plan(obs).groupBy("id").agg(F.count(F.lit(1)).alias("_per_id"))
    planned = (_taxon_key(obs).select("_tk", "_tnull", "id").distinct().join(plan_rows, "id")
               .groupBy("_tk", "_tnull").agg(F.sum("_per_id").alias("planned")))
    out = per_taxon.join(planned, ["_tk", "_tnull"], "left").join(coll, ["_tk", "_tnull"], "left")
    return out.select("taxon_name", "rows", "observations", "no_url",
                      F.coalesce("planned", F.lit(0)).cast("long").alias("planned"),
                      F.coalesce("collisions", F.lit(0)).cast("long").alias("collisions"))


def fetch_images(plan: DataFrame, out_dir: str, fetcher=None, timeout: float = 30.0,
                 partitions: int | None = None) -> DataFrame:
    """Download every planned photo into ``out_dir``, one file per planned name.

    ``out_dir`` is any folder the executors can reach (a local or mounted
    path, or a URI that Arrow's file-system layer opens, such as HDFS or S3).
    A failed fetch is recorded with its error and the run continues. Files are
    written under a temporary name and then moved into place, so a stop never
    leaves a partial file that a rerun would skip.
    """
    import urllib.request

    def http(url: str) -> bytes:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.read()

    fetch = fetcher or http

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = open_folder(out_dir)
        for pdf in batches:
            out = []
            for name, oid, url in zip(pdf["file_name"], pdf["id"], pdf["url"]):
                try:
                    data = fetch(url)
                    tmp = f"{root}/.{name}.part"
                    with filesystem.open_output_stream(tmp) as fh:
                        fh.write(data)
                    filesystem.move(tmp, f"{root}/{name}")
                    out.append((name, oid, url, "ok", len(data), None))
                except Exception as e:  # recorded per file; the run continues
                    out.append((name, oid, url, "failed", None, f"{type(e).__name__}: {e}"))
            yield pd.DataFrame(out, columns=["file_name", "id", "url", "status", "bytes", "error"])

    n = partitions or plan.sparkSession.sparkContext.defaultParallelism
    ship_package(plan.sparkSession)
    return plan.repartition(n, "file_name").mapInPandas(
        run, "file_name string, id long, url string, status string, bytes long, error string")


def files_present(spark, folder: str) -> DataFrame:
    """File names already in a download folder (none when it does not exist).

    Listed with the ``binaryFile`` source selecting only the path, so no file
    content is read.
    """
    from pyspark.errors import AnalysisException

    try:
        listing = spark.read.format("binaryFile").load(folder).select("path")
    except AnalysisException:
        return spark.createDataFrame([], "file_name string")
    return listing.select(F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"))


# ----- check statements (DuckDB SQL over the input tables) ---------------------------

_ROOT_SQL = """
bounds AS (SELECT min(path) AS lo, max(path) AS hi FROM image_files),
common AS (SELECT max(i) AS n FROM bounds, range(0, least(length(lo), length(hi)) + 1) t(i)
           WHERE substr(lo, 1, i) = substr(hi, 1, i)),
root AS (SELECT substr(lo, 1, n - strpos(reverse(substr(lo, 1, n)), '/') + 1) AS root FROM bounds, common),
parts AS (
  SELECT path, length, regexp_extract(substr(path, length(root) + 1), '^([^/]*)/', 1) AS folder,
    regexp_extract(path, '([^/]*)$', 1) AS file_name
  FROM image_files, root
)"""

_NORM = "translate(regexp_replace(lower({0}), '^\\s+|\\s+$', '', 'g'), '_-', '  ')"

IMAGE_FILE_SCAN_SQL = f"""
WITH {_ROOT_SQL.strip()},
s AS (SELECT *, lower(regexp_replace(regexp_extract(file_name, '^.+(\\.[^.]*)$', 1), '^\\.', '')) AS suffix FROM parts)
SELECT path, folder, file_name, suffix, length FROM s
WHERE suffix IN ({", ".join(f"'{x}'" for x in IMAGE_SUFFIXES)})
"""

CLASS_ALIAS_JOIN_SQL = f"""
WITH {_ROOT_SQL.strip()},
folders AS (SELECT DISTINCT folder FROM parts),
m AS (
  SELECT a.class_name, f.folder, a.alias, a.priority,
    row_number() OVER (PARTITION BY a.class_name ORDER BY a.priority, f.folder) AS rn
  FROM class_aliases a JOIN folders f ON {_NORM.format('a.alias')} = {_NORM.format('f.folder')}
)
SELECT class_name, folder, alias, CAST(priority AS INTEGER) AS priority FROM m WHERE rn = 1
"""

_USABLE_SQL = """
trimmed AS (SELECT *, regexp_replace(image_url, '^\\s+|\\s+$', '', 'g') AS url FROM crop_observations),
usable AS (
  SELECT *, CAST(id AS VARCHAR) || coalesce(nullif(regexp_extract(regexp_extract(
      regexp_replace(regexp_replace(url, '^([A-Za-z][A-Za-z0-9+.\\-]*:)?//[^/?#]*', ''), '[?#].*$', ''),
      '([^/]*)$', 1), '^.+(\\.[^.]*)$', 1), ''), '.jpg') AS file_name
  FROM trimmed WHERE url IS NOT NULL AND url <> ''
),
plan AS (
  SELECT file_name, id, url FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY id, url) AS rn FROM usable) WHERE rn = 1
)"""

DOWNLOAD_PLAN_SQL = f"""
WITH {_USABLE_SQL.strip()}
SELECT file_name, id, url FROM plan
"""

OBSERVATION_AUDIT_SQL = f"""
WITH {_USABLE_SQL.strip()},
per AS (
  SELECT taxon_name, count(*) AS rows, count(DISTINCT id) AS observations,
    count(*) FILTER (WHERE image_url IS NULL OR regexp_replace(image_url, '^\\s+|\\s+$', '', 'g') = '') AS no_url
  FROM crop_observations GROUP BY taxon_name
),
planned AS (
  SELECT o.taxon_name, count(*) AS planned
  FROM (SELECT DISTINCT taxon_name, id FROM crop_observations) o JOIN plan p ON o.id = p.id GROUP BY o.taxon_name
),
named AS (SELECT file_name, count(*) AS k FROM usable GROUP BY file_name),
coll AS (
  SELECT u.taxon_name, count(*) FILTER (WHERE n.k > 1) AS collisions
  FROM usable u JOIN named n ON u.file_name = n.file_name GROUP BY u.taxon_name
)
SELECT per.taxon_name, per.rows, per.observations, per.no_url, coalesce(planned.planned, 0) AS planned,
  coalesce(coll.collisions, 0) AS collisions
FROM per
LEFT JOIN planned ON per.taxon_name IS NOT DISTINCT FROM planned.taxon_name
LEFT JOIN coll ON per.taxon_name IS NOT DISTINCT FROM coll.taxon_name
"""

DUPLICATE_IMAGES_SQL = f"""
WITH {_ROOT_SQL.strip()},
g AS (
  SELECT i.content, min(p.path) AS first_path, count(*) AS n_copies, max(p.length) AS length,
    list_sort(list(p.path)) AS paths, list_sort(list(DISTINCT p.folder)) AS folders
  FROM image_files i JOIN parts p ON i.path = p.path
  WHERE i.length > 0 GROUP BY i.content
)
SELECT first_path, n_copies, length, paths, folders FROM g WHERE n_copies > 1
"""

"""Laws of jobs whose exact output is open: tuning, augmentation and the inspection sample."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldcast import jobs
from fieldcast.plans import classifier as clf
from fieldcast.plans import crops as cr
from fieldcast.plans import selection as sel
from tests.conftest import tables_dir


def test_tuning_picks_best_candidate(spark):
    data = jobs.proxy_dataset(spark, tables_dir("sf0.01"))
    table, model = sel.tune_and_finalize(data, ["max_temp_f", "precip_in", "mean_humidity_pct"])
    rows = table.collect()
    assert sum(r.chosen for r in rows) == 1
    best = max(rows, key=lambda r: r.cv_r2_mean)
    assert [r for r in rows if r.chosen][0].cv_r2_mean == best.cv_r2_mean
    assert [r.candidate for r in rows].count("baseline") == 1
    assert len(model.coefficients) == 3


def test_augmentation_is_bounded_and_repeatable(spark):
    d = tables_dir("sf0.001")
    files = spark.read.parquet(f"{d}/image_files.parquet")
    norm = cr.normalize_images(files).where(F.col("status") == "ok").select(
        F.col("path").alias("source_path"), "pixels")
    a = clf.augment_images(norm, copies=2).drop("pixels").orderBy("source_path", "copy").collect()
    b = clf.augment_images(norm.repartition(3), copies=2).drop("pixels").orderBy("source_path", "copy").collect()
    assert a == b and len(a) == 2 * norm.count()
    assert all(abs(r.rotation_turns) <= 0.08 and 0.9 <= r.zoom <= 1.1 for r in a)
    sizes = {len(r.pixels) for r in clf.augment_images(norm, copies=1).collect()}
    assert sizes == {160 * 160 * 3}


def test_inspection_sample_laws(spark):
    d = tables_dir("sf0.01")
    first = jobs.inspection_sample(spark, d).collect()
    again = jobs.inspection_sample(spark, d).collect()
    split = {r.path: r.split for r in jobs.stratified_split(spark, d).collect()}
    assert len(first) == min(9, sum(1 for s in split.values() if s == "train"))
    assert len({r.path for r in first}) == len(first)
    assert all(split[r.path] == "train" for r in first)
    assert sorted(r.path for r in first) == sorted(r.path for r in again)


def test_intake_audit_counts(spark):
    import pandas as pd

    d = tables_dir("sf0.1")
    got = jobs.image_intake_audit(spark, d).toPandas()
    raw = pd.read_parquet(f"{d}/image_files.parquet")
    assert got.files.sum() == len(raw) and got.bytes.sum() == raw.length.sum()
    assert got["empty"].sum() == (raw.length == 0).sum()
    assert (got.image_suffix <= got.files).all() and (got.decodable <= got.files).all()
    picked = {r.folder: r.class_name for r in jobs.class_alias_join(spark, d).collect()}
    assert {r.folder: r.class_name for r in got.itertuples() if r.class_name} == picked


def test_classify_images_laws(spark):
    d = tables_dir("sf0.1")
    got = jobs.classify_images(spark, d).toPandas()
    paths = spark.read.parquet(f"{d}/image_embeddings.parquet").select("path").distinct().count()
    assert len(got) == paths and got.image.is_unique
    assert got.confidence.between(0.5, 1.0).all()
    assert ((got.raw_probability_class_1 >= 0.5) == (got.predicted_label == "garbanzo")).all()


def test_feature_set_comparison_laws(spark):
    got = jobs.feature_set_comparison(spark, tables_dir("sf0.01")).toPandas()
    assert len(got) == 6 and set(got.feature_set) == {"weather", "noise", "mixed"}
    n = got.n_train + got.n_test
    assert (got.n_test == (0.25 * n).apply(lambda v: int(-(-v // 1)))).all()
    assert got.n_test.nunique() == 1
    for model in ("linear", "mlp"):
        rows = got[got.model == model].set_index("feature_set")
        assert rows.loc["noise", "r2"] < 0.05
        assert rows.loc["weather", "r2"] - rows.loc["noise", "r2"] >= 0.2


def test_class_vocabulary_round_trip(spark):
    rows = jobs.class_vocabulary(spark, tables_dir("sf0.01")).collect()
    assert [(r.class_index, r.class_name) for r in rows] == [(0, "alfalfa"), (1, "garbanzo")]

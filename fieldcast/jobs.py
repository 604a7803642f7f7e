"""One function per job: ``job(spark, tables_dir) -> DataFrame``.

Each reads the input tables it needs from ``tables_dir`` (Parquet files named
after the tables), runs the plan and returns the lazy result. Jobs that also
write files (exports, models, metadata) put them in a fresh folder below the
session's shared work folder, see :func:`fieldcast.session.new_output_dir`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.operators import linear as lin
from fieldcast.operators.metrics import regression_metrics as _regression_metrics
from fieldcast.plans import backtest, image_store, label_review, monitoring
from fieldcast.plans import classifier as clf
from fieldcast.plans import crops as cr
from fieldcast.plans import dataset as ds
from fieldcast.plans import modelling as mdl
from fieldcast.plans import photos as ph
from fieldcast.plans import selection as sel
from fieldcast.plans import reports as rp
from fieldcast.plans import weather as wx
from fieldcast.session import materialize, new_output_dir, small_batches
from fieldcast.sources import csv_feeds, fetch, files
from fieldcast.sources import payloads as pl
from fieldcast.sources.tables import read_table, read_written
from fieldcast.streaming import feeds as stream


def _weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wx.weather_table_from_feeds(read_table(spark, tables_dir, "daily_weather"),
                                       read_table(spark, tables_dir, "hourly_weather"))


def proxy_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The proxy-target model dataset of every site."""
    return ds.model_dataset_proxy(_weather(spark, tables_dir))


def materialized(df: DataFrame) -> DataFrame:
    """A result several steps of a job reuse, computed once (see :func:`fieldcast.session.materialize`)."""
    return materialize(df)


def publish(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet (to ``path`` or a fresh folder) and return the written table.

    The returned DataFrame reads the files, so callers see exactly what was
    stored, in the stored column order.
    """
    path = path or new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _reused_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialized(proxy_dataset(spark, tables_dir))


def weather_table_from_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weather table per site built from the daily and hourly feeds, written as Parquet."""
    return publish(_weather(spark, tables_dir), "weather_table")


def model_dataset_proxy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready daily table per site with the proxy target and 17 features.

    The dataset is written in its fixed column order, with its per-site
    metadata records as JSON beside it.
    """
    base = new_output_dir(spark, "model_dataset_proxy")
    data = publish(proxy_dataset(spark, tables_dir), "model_dataset_proxy", f"{base}/data")
    files.write_json_records(ds.dataset_metadata(data), f"{base}/metadata")
    return data


def model_dataset_measured(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready table per site and field with the logged irrigation target, written with its metadata."""
    base = new_output_dir(spark, "model_dataset_measured")
    data = publish(ds.model_dataset_measured(_weather(spark, tables_dir),
                                             read_table(spark, tables_dir, "irrigation_log")),
                   "model_dataset_measured", f"{base}/data")
    meta = ds.dataset_metadata(data, ["site_id", "field_name"], using_proxy_target=False)
    files.write_json_records(meta, f"{base}/metadata")
    return data


def _farms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wx.site_farms(read_table(spark, tables_dir, "daily_weather"))


def dataset_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-site metadata record of the proxy dataset, written as JSON and read back."""
    base = new_output_dir(spark, "model_dataset_proxy")
    data = publish(proxy_dataset(spark, tables_dir), "model_dataset_proxy", f"{base}/data")
    meta = ds.dataset_metadata(data)
    path = files.write_json_records(meta, f"{base}/metadata")
    return files.read_json_records(spark, path, meta.schema)


def model_dataset_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proxy dataset written as headed CSV, returned as the text read back."""
    data = proxy_dataset(spark, tables_dir)
    path = files.write_csv(data, new_output_dir(spark, "model_dataset_csv"))
    return files.read_csv_text(spark, path, data.columns)


def irrigation_log_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Irrigation log rows with a date; rows without one go to a quarantine folder."""
    kept, rejected = ds.split_irrigation_log(read_table(spark, tables_dir, "irrigation_log"))
    rejected.write.parquet(new_output_dir(spark, "irrigation_log_quarantine"))
    return kept


def chronological_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five rows of each site's model dataset in date order."""
    return rp.chronological_preview(proxy_dataset(spark, tables_dir), 5)


def latest_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest model row per site."""
    return rp.latest_conditions(proxy_dataset(spark, tables_dir))


def smoothed_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-row trailing means of max temperature and of the target per site."""
    return rp.smoothed_trend(proxy_dataset(spark, tables_dir))


def farm_water_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly estimated irrigation need per farm."""
    return rp.farm_water_budget(proxy_dataset(spark, tables_dir), _farms(spark, tables_dir))


def need_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily need per farm and month."""
    return rp.need_quantiles(proxy_dataset(spark, tables_dir), _farms(spark, tables_dir))


def monthly_weather_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly weather per site."""
    return rp.monthly_weather_summary(_weather(spark, tables_dir))


def scatter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs, correlation and slope of each candidate feature against the target."""
    return rp.scatter_summary(proxy_dataset(spark, tables_dir))


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness of each registered site's daily and hourly feeds."""
    return rp.station_coverage(read_table(spark, tables_dir, "weather_sites"),
                               read_table(spark, tables_dir, "daily_weather"),
                               read_table(spark, tables_dir, "hourly_weather"))


def dry_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive dry rows per site with their evapotranspiration."""
    days = wx.rename_daily(wx.current_daily(read_table(spark, tables_dir, "daily_weather")))
    return rp.dry_spells(days.select("site_id", "date", "precip_in", "et0_in"))


def irrigation_vs_need(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged water per field and month against the weather-based need of its site."""
    return rp.irrigation_vs_need(read_table(spark, tables_dir, "irrigation_log"),
                                 proxy_dataset(spark, tables_dir))


def weather_csv_load(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Typed daily weather from a folder of CSV files, one per site; unreadable lines also go to a quarantine table."""
    return csv_feeds.with_quarantine(csv_feeds.load_weather_csv(spark, csv_dir), new_output_dir(spark, "weather_csv_quarantine"))


def irrigation_csv_load(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Typed irrigation log entries from a folder of CSV files, one per site, with the same quarantine."""
    return csv_feeds.with_quarantine(csv_feeds.load_irrigation_csv(spark, csv_dir), new_output_dir(spark, "irrigation_csv_quarantine"))


def weather_payload_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every raw payload; failing ones are written to a quarantine folder."""
    payloads = read_table(spark, tables_dir, "weather_payloads")
    pl.quarantined_payloads(payloads).write.parquet(new_output_dir(spark, "payload_quarantine"))
    return pl.validate_payloads(payloads)


def weather_daily_unnest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily arrays of valid payloads as one row per payload and date."""
    ok = pl.ok_payloads(read_table(spark, tables_dir, "weather_payloads"))
    return pl.unnest_daily(ok).drop("fetched_at")


def weather_hourly_unnest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly arrays of valid payloads as one row per payload and local hour."""
    ok = pl.ok_payloads(read_table(spark, tables_dir, "weather_payloads"))
    return pl.unnest_hourly(ok).drop("fetched_at")


def weather_table_from_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weather table per site from raw archive payloads; failing payloads are quarantined."""
    payloads = read_table(spark, tables_dir, "weather_payloads")
    pl.quarantined_payloads(payloads).write.parquet(new_output_dir(spark, "payload_quarantine"))
    return publish(wx.weather_table_from_payloads(payloads), "weather_table_from_payloads")


def weather_fetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive requests still to make; sites with an invalid range are written to a report folder."""
    plan, invalid = fetch.weather_fetch_plan(read_table(spark, tables_dir, "weather_sites"),
                                             read_table(spark, tables_dir, "weather_payloads"))
    invalid.select("site_id", "start_date", "end_date").write.parquet(
        new_output_dir(spark, "sites_with_invalid_range"))
    return plan


def weather_fetch(spark: SparkSession, tables_dir: str, fetched_dir: str | None = None,
                  fetcher: fetch.Fetcher | None = None, wave: int | None = None) -> DataFrame:
    """Fetch every planned request over HTTP; one result row per request.

    Answers are appended to the payload table in ``fetched_dir`` (default: a
    new one) after every ``wave`` requests or so. A later run with the same
    folder asks only for what is missing, also where the first was stopped.
    """
    fetched_dir = fetched_dir or new_output_dir(spark, "fetched_payloads")
    payloads = read_table(spark, tables_dir, "weather_payloads")
    payloads = payloads.unionByName(read_written(spark, fetched_dir, payloads.schema))
    plan, _ = fetch.weather_fetch_plan(read_table(spark, tables_dir, "weather_sites"), payloads)
    return fetch.fetch_in_waves(materialize(plan), fetched_dir, new_output_dir(spark, "fetch_results"), fetcher, wave)


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 25% random test split of the complete model rows (seed 42)."""
    return mdl.holdout(_reused_dataset(spark, tables_dir)).select("site_id", "date", "split")


def kfold_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five shuffled folds of exact, balanced sizes over the complete model rows."""
    return mdl.kfold(_reused_dataset(spark, tables_dir)).select("site_id", "date", "fold")


def walk_forward_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of the linear model on each year when it is fitted on the earlier years only."""
    return backtest.walk_forward(proxy_dataset(spark, tables_dir))


def weather_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weather with the feed's gaps filled from archived payloads, written as Parquet."""
    filled = monitoring.fill_gaps(read_table(spark, tables_dir, "daily_weather"), read_table(spark, tables_dir, "weather_payloads"))
    return publish(filled, "weather_gap_fill")


def weather_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose temperature, rain or ET0 is far from the site's own climatology of the month."""
    return monitoring.anomalies(read_table(spark, tables_dir, "daily_weather"))


def site_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shift and spread of each site's weather features per season against the model's training rows."""
    data = _reused_dataset(spark, tables_dir)
    train = mdl.holdout(data).where(F.col("split") == "train")
    return monitoring.feature_drift(data, train, mdl.WEATHER_FEATURES)


def irrigation_forecast(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Next day's irrigation need per site from a saved linear model.

    ``model_path`` names a model that :func:`linear_irrigation_model` saved; by default one is fitted and saved first.
    """
    weather = materialized(_weather(spark, tables_dir))
    if model_path is None:
        model_path = f"{new_output_dir(spark, 'linear_model')}/model"
        mdl.linear_irrigation_model(ds.model_dataset_proxy(weather), save_path=model_path)
    return monitoring.forecast(weather, lin.load_model(model_path))


def noise_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five seeded random integer columns per model row, as a negative control."""
    return mdl.noise_features(proxy_dataset(spark, tables_dir))


def linear_irrigation_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout predictions of the linear model on the weather features; the model is saved."""
    base = new_output_dir(spark, "linear_model")
    preds, _ = mdl.linear_irrigation_model(proxy_dataset(spark, tables_dir), save_path=f"{base}/model")
    preds = materialized(preds)
    _regression_metrics(preds).write.json(f"{base}/holdout_metrics")
    return preds


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE, RMSE and R² of the linear model's holdout predictions."""
    preds, _ = mdl.linear_irrigation_model(proxy_dataset(spark, tables_dir))
    return _regression_metrics(preds)


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the linear model before saving and after reloading in a new session."""
    data = _reused_dataset(spark, tables_dir)
    _, model = mdl.linear_irrigation_model(data)
    path = lin.save_model(model, new_output_dir(spark, "linear_model"))
    reloaded = lin.load_model(path, session=spark.newSession())
    return mdl.model_roundtrip(data, model, reloaded)


def score_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What-if scenarios scored for every site's latest row with the linear model."""
    data = _reused_dataset(spark, tables_dir)
    _, model = mdl.linear_irrigation_model(data)
    latest = rp.latest_rows(data, ["date", *ds.FEATURE_COLUMNS])
    return mdl.score_scenarios(latest, read_table(spark, tables_dir, "irrigation_scenarios"), model)


def per_site_linear_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout quality of a separate linear fit for every site."""
    return mdl.per_site_linear_models(_reused_dataset(spark, tables_dir))


def best_subset_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated fits of every subset of the 17 features; all results written as CSV."""
    results = sel.best_subset_search(spark, proxy_dataset(spark, tables_dir))
    base = new_output_dir(spark, "subset_search")
    path = files.write_csv(results, f"{base}/all_subsets")
    written = spark.read.schema(results.schema).option("header", "true").csv(path)
    sel.top_subsets(written, 1).write.json(f"{base}/winner")
    return written


def top_subsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 best feature subsets of the search; rank 1 is the chosen subset."""
    return sel.top_subsets(sel.best_subset_search(spark, proxy_dataset(spark, tables_dir)), 15)


def best_subset_search_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's winning feature subset from its own cross-validated search."""
    return sel.best_subset_by_site(proxy_dataset(spark, tables_dir))


def tune_and_finalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline versus tuned linear model on the winning subset; the chosen one is refit and saved."""
    data = _reused_dataset(spark, tables_dir)
    best = sel.top_subsets(sel.best_subset_search(spark, data), 1).first()
    table, model = sel.tune_and_finalize(data, best["features"].split(", "))
    model.write().save(new_output_dir(spark, "tuned_linear_model"))
    return table


def _files(spark: SparkSession, tables_dir: str, root: str = cr.RAW_PHOTO_ROOT):
    return read_table(spark, tables_dir, "image_files"), root


def _class_split(spark: SparkSession, tables_dir: str):
    """(listing, picked folders, stratified split) of the raw photo folders."""
    files, root = _files(spark, tables_dir)
    scan = cr.image_file_scan(files, root)
    folders = cr.with_path_parts(files.select("path"), root).select("folder")
    picked = cr.class_alias_join(folders, read_table(spark, tables_dir, "class_aliases"))
    split = materialized(cr.stratified_split(cr.class_files(scan, picked)))
    return files, picked, split


def image_file_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image files of the raw photo folders by suffix in any letter case."""
    files, root = _files(spark, tables_dir)
    return cr.image_file_scan(files, root)


def class_alias_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw folder picked for each crop class through the alias table."""
    files, root = _files(spark, tables_dir)
    folders = cr.with_path_parts(files.select("path"), root).select("folder")
    return cr.class_alias_join(folders, read_table(spark, tables_dir, "class_aliases"))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train/val/test split of each class's image files, exact sizes, seed 42."""
    _, _, split = _class_split(spark, tables_dir)
    return split.select("path", "class_name", "split")


def class_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered class list of the classifier, written as JSON and read back."""
    _, _, split = _class_split(spark, tables_dir)
    vocab = cr.class_vocabulary(split)
    path = files.write_json_records(vocab.coalesce(1), new_output_dir(spark, "class_names"))
    return files.read_json_records(spark, path, vocab.schema).orderBy("class_index")


def duplicate_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-identical photo files stored under different paths."""
    f, root = _files(spark, tables_dir)
    return cr.duplicate_images(f, root)


def image_crop_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Oriented size and centred crop box of every decodable photo."""
    f, _ = _files(spark, tables_dir)
    return cr.image_crop_boxes(f)


def image_intake_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw folder: files by kind and size, and the class it feeds."""
    f, root = _files(spark, tables_dir)
    folders = cr.with_path_parts(f.select("path"), root).select("folder")
    picked = cr.class_alias_join(folders, read_table(spark, tables_dir, "class_aliases"))
    return cr.image_intake_audit(f, root, picked)


def normalize_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every photo decoded, oriented, centre-cropped and resized to 160 x 160, with a status."""
    f, _ = _files(spark, tables_dir)
    return cr.normalize_images(f)


def image_dataset(spark: SparkSession, tables_dir: str, dataset_dir: str | None = None, clear: bool = False) -> DataFrame:
    """Prepared 160 x 160 dataset written by split and class; returns the manifest.

    In a ``dataset_dir`` that earlier runs wrote to (default: a new folder),
    images are added to theirs, or take their place with ``clear``.
    """
    f, picked, split = _class_split(spark, tables_dir)
    folder = dataset_dir or new_output_dir(spark, "image_dataset")
    image_store.add_run(cr.image_dataset(f, split), picked, split, folder, clear)
    return image_store.current_manifest(spark, folder)


def split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned and written images per class and split, zeros included."""
    f, picked, split = _class_split(spark, tables_dir)
    decodable = cr.decode_sizes(f).where("decoded").select("path")
    return cr.split_counts(picked, split, split.join(decodable, "path"))


def labelled_image_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training split of the prepared dataset read back with class labels."""
    f, _, split = _class_split(spark, tables_dir)
    out = cr.write_image_dataset(cr.image_dataset(f, split), new_output_dir(spark, "image_dataset"))
    return cr.labelled_image_scan(spark, out["images"], "train", cr.class_vocabulary(split))


def inspection_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to nine random training images for a person to look at."""
    _, _, split = _class_split(spark, tables_dir)
    return cr.inspection_sample(split, cr.class_vocabulary(split))


def observation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per taxon checks of the photo observation list before downloading."""
    return cr.observation_audit(read_table(spark, tables_dir, "crop_observations"))


def download_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation photos still to download, each with its target file name."""
    return cr.download_plan(read_table(spark, tables_dir, "crop_observations"))


def image_download(spark: SparkSession, tables_dir: str, photo_dir: str | None = None,
                   fetcher: Callable[[str], bytes] | None = None) -> DataFrame:
    """Download planned photos into a folder; failures are recorded and skipped.

    Photos already in ``photo_dir`` (default: a new folder) are not fetched again.
    """
    target = photo_dir or new_output_dir(spark, "photos")
    plan = cr.download_plan(read_table(spark, tables_dir, "crop_observations"), cr.files_present(spark, target))
    return materialize(cr.fetch_images(plan, target, fetcher))


def _trained(spark: SparkSession, tables_dir: str):
    """(examples, vocabulary, fitted model, saved path) of the crop classifier."""
    _, _, split = _class_split(spark, tables_dir)
    vocab = cr.class_vocabulary(split)
    examples = materialize(clf.training_examples(read_table(spark, tables_dir, "image_embeddings"), split, vocab))
    model = clf.fit_classifier(examples)
    path = clf.save_classifier(model, vocab, new_output_dir(spark, "crop_classifier"))
    return examples, vocab, model, path


def _test_predictions(model, examples: DataFrame) -> DataFrame:
    test = examples.where(F.col("split") == "test")
    return clf.class_one_probability(model, test).select("path", F.col("label").cast("int").alias("label"),
                                                         "probability")


def train_crop_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-1 probabilities of the test split from a classifier fitted on cached embeddings."""
    examples, _, model, _ = _trained(spark, tables_dir)
    return _test_predictions(model, examples)


def classifier_learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss and accuracy per epoch of the crop classifier on its training and validation photos."""
    _, _, model, _ = _trained(spark, tables_dir)
    return clf.learning_history(spark, model)


def classify_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedded photo labelled by the saved classifier."""
    _, _, _, path = _trained(spark, tables_dir)
    model, vocab = clf.load_classifier(spark, path)
    return clf.classify(model, vocab, read_table(spark, tables_dir, "image_embeddings"))


def classify_new_photos(spark: SparkSession, tables_dir: str, photos: DataFrame | None = None) -> DataFrame:
    """Raw photos (path, content, exif_orientation; default: the whole listing) labelled in one go, JPEG included.

    The classifier learns from the split photos of the class folders; it is saved.
    """
    listing, _, split = _class_split(spark, tables_dir)
    vocab = cr.class_vocabulary(split)
    labelled = listing.join(split.select("path", "class_name", "split"), "path")
    found, model = ph.classify_photos(listing if photos is None else photos, labelled, vocab)
    clf.save_classifier(model, vocab, new_output_dir(spark, "photo_classifier"))
    return found


def doubtful_photo_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled photos with the label that a classifier fitted without them suggests."""
    _, _, split = _class_split(spark, tables_dir)
    vocab = cr.class_vocabulary(split)
    return label_review.doubtful_labels(clf.training_examples(read_table(spark, tables_dir, "image_embeddings"), split, vocab), vocab)


def evaluate_crop_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and log loss of the classifier on the test split."""
    examples, _, model, _ = _trained(spark, tables_dir)
    return clf.evaluate(_test_predictions(model, examples), "test")


def embed_images(spark: SparkSession, tables_dir: str, embedding_dir: str | None = None) -> DataFrame:
    """Frozen-backbone feature vectors of every decodable photo, each computed once.

    The vectors are stored in ``embedding_dir`` (default: a new folder); a later
    run with the same folder decodes only photos that have none there.
    """
    f, _ = _files(spark, tables_dir)
    embedding_dir = embedding_dir or new_output_dir(spark, "embeddings")
    schema = "path string, backbone string, embedding array<float>, computed_at timestamp"
    done = read_written(spark, embedding_dir, schema).where(F.col("backbone") == clf.BACKBONE).select("path")
    with small_batches(spark, cr.IMAGES_AT_ONCE):
        clf.embed_images(cr.normalize_images(f.join(done, "path", "left_anti"))).write.mode("append").parquet(embedding_dir)
    return read_written(spark, embedding_dir, schema).where(F.col("backbone") == clf.BACKBONE)


def augment_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two randomly flipped, rotated and zoomed copies of every training image."""
    f, _, split = _class_split(spark, tables_dir)
    train = cr.image_dataset(f, split.where(F.col("split") == "train")).where(F.col("status") == "ok")
    return clf.augment_images(train)


def _stream_dirs(spark: SparkSession, name: str, state_dir: str | None) -> tuple[str, str]:
    """Table and checkpoint folders; a stream goes on where the last run with ``state_dir`` stopped."""
    base = state_dir or new_output_dir(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def daily_weather_current(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Current daily weather table kept by merging arriving feed batches."""
    table, ckpt = _stream_dirs(spark, "daily_weather_current", state_dir)
    return stream.daily_weather_current(spark, tables_dir, table, ckpt)


def hourly_weather_current(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Current hourly weather table kept by merging arriving readings."""
    table, ckpt = _stream_dirs(spark, "hourly_weather_current", state_dir)
    return stream.hourly_weather_current(spark, tables_dir, table, ckpt)


def hourly_to_daily_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily humidity and wind rolled up from streaming hourly readings."""
    table, ckpt = _stream_dirs(spark, "hourly_to_daily", state_dir)
    return stream.hourly_to_daily_stream(spark, tables_dir, table, ckpt)


def model_dataset_incremental(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Proxy model dataset kept current from streaming daily and hourly feeds."""
    root, ckpt = _stream_dirs(spark, "model_dataset_incremental", state_dir)
    return stream.maintain_dataset(spark, tables_dir, root, ckpt, measured=False).select(*ds.PROXY_COLUMNS)


def model_dataset_measured_incremental(spark: SparkSession, tables_dir: str,
                                       state_dir: str | None = None) -> DataFrame:
    """Measured-target model dataset kept current from streaming feeds and log entries."""
    root, ckpt = _stream_dirs(spark, "model_dataset_measured_incremental", state_dir)
    out = stream.maintain_dataset(spark, tables_dir, root, ckpt, measured=True)
    return out.select("site_id", "field_name", "date", "target_type", "irrigation_amount", "irrigation_unit",
                      "previous_irrigation_amount", "days_since_irrigation", "days_since_rain", "temp_3day_avg_f",
                      "precip_3day_sum_in", "et0_3day_sum_in")


def mlp_irrigation_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout predictions of the neural irrigation model; weights and history are saved."""
    from fieldcast.operators.mlp import save_mlp

    preds, model = mdl.mlp_irrigation_model(proxy_dataset(spark, tables_dir))
    base = new_output_dir(spark, "mlp_model")
    save_mlp(model, spark, f"{base}/model")
    spark.createDataFrame(model.history, "epoch int, train_loss double, val_loss double").write.json(f"{base}/history")
    return preds


def learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and validation loss per epoch of the neural irrigation model."""
    _, model = mdl.mlp_irrigation_model(proxy_dataset(spark, tables_dir))
    return spark.createDataFrame(model.history, "epoch int, train_loss double, val_loss double")


def feature_set_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather, noise and mixed feature sets scored side by side with both models."""
    return mdl.feature_set_comparison(proxy_dataset(spark, tables_dir))


def hourly_to_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean humidity and wind per site from the hourly feed (batch roll-up)."""
    return wx.hourly_to_daily(read_table(spark, tables_dir, "hourly_weather"))

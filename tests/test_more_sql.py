"""Current tables, log load, metadata and duplicates against their check SQL."""

from __future__ import annotations

import pandas as pd
import pytest

from fieldcast import jobs
from fieldcast.plans import crops as cr
from fieldcast.plans import dataset as ds
from tests.compare import assert_frames_match, spark_to_pandas
from tests.conftest import duck, tables_dir


def _rows_as_text(df: pd.DataFrame) -> list[str]:
    return sorted(df.astype(str).apply("|".join, axis=1).tolist())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_log_load_and_metadata(spark, folder):
    d = tables_dir(folder)
    con = duck(d)
    got = spark_to_pandas(jobs.irrigation_log_load(spark, d))
    want = con.execute(ds.IRRIGATION_LOG_LOAD_SQL).df()
    assert list(got.columns) == list(want.columns) and len(got) == len(want)
    meta = spark_to_pandas(jobs.dataset_metadata(spark, d))
    want_meta = con.execute(ds.DATASET_METADATA_SQL).df()
    assert_frames_match(meta, want_meta, ["site_id"])


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_duplicates_match_sql(spark, folder):
    d = tables_dir(folder)
    got = spark_to_pandas(jobs.duplicate_images(spark, d))
    want = duck(d).execute(cr.DUPLICATE_IMAGES_SQL).df()
    assert_frames_match(got, want, ["first_path"])

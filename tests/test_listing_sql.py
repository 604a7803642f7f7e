"""Listing, planning and audit jobs against their check SQL."""

from __future__ import annotations

import pytest

from fieldcast import jobs
from fieldcast.plans import crops as cr
from fieldcast.sources import fetch
from tests.compare import assert_frames_match, spark_to_pandas
from tests.conftest import duck, tables_dir

CASES = [
    ("image_file_scan", cr.IMAGE_FILE_SCAN_SQL, ["path"]),
    ("class_alias_join", cr.CLASS_ALIAS_JOIN_SQL, ["class_name"]),
    ("download_plan", cr.DOWNLOAD_PLAN_SQL, ["file_name"]),
    ("observation_audit", cr.OBSERVATION_AUDIT_SQL, ["taxon_name"]),
    ("weather_fetch_plan", fetch.WEATHER_FETCH_PLAN_SQL, ["site_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql, keys):
    d = tables_dir(folder)
    got = spark_to_pandas(getattr(jobs, name)(spark, d))
    want = duck(d).execute(sql).df()
    assert list(got.columns) == list(want.columns)
    if "taxon_name" in keys:
        got["taxon_name"] = got["taxon_name"].fillna("<none>")
        want["taxon_name"] = want["taxon_name"].fillna("<none>")
    assert_frames_match(got, want, keys)

"""CSV folders with made-up lines, good and damaged, in several column orders."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fieldcast import jobs


def write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
        file.write(text)
    return folder


def test_columns_are_found_by_name_and_no_line_is_lost(spark, scratch):
    write(scratch, "12.csv", "date,max_temp_f,precip_in,station\n2024-05-01,70.5,,x\n2024-05-02,71\n2024-05-03,1,T,x\nunknown,1,2,x\n2024-05-04,NaN,2,x\n")
    write(scratch, "7.csv", '﻿precip_in,"Date"\n0.25,2024-05-01\n0.5,2024-02-30\n\n')
    write(scratch, "9.csv", "date\n")
    write(scratch, "notes.txt", "not a feed")
    got = jobs.weather_csv_load(spark, scratch).collect()
    good = {(r.site_id, r.date): (r.max_temp_f, r.precip_in) for r in got if r.problem is None and r.date}
    assert good == {(12, dt.date(2024, 5, 1)): (70.5, None), (7, dt.date(2024, 5, 1)): (None, 0.25)}
    bad = {(r.site_id, r.problem, r.raw_line) for r in got if r.problem}
    assert bad == {(12, "field_count", "2024-05-02,71"), (12, "bad_number", "2024-05-03,1,T,x"), (12, "bad_date", "unknown,1,2,x"),
                   (12, "bad_number", "2024-05-04,NaN,2,x"), (7, "bad_date", "0.5,2024-02-30"), (7, "field_count", "")}
    assert len(got) == len(good) + len(bad)
    assert all(r.date is None and r.precip_in is None for r in got if r.problem)


def test_a_long_file_is_read_in_blocks(spark, scratch):
    write(scratch, "1.csv", "date,precip_in\n" + "".join(f"2024-05-01,{n}\n" for n in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = jobs.weather_csv_load(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(r.precip_in for r in rows) == list(range(20_000))


def test_required_columns(spark, scratch):
    with pytest.raises(ValueError, match="1.csv"):
        jobs.weather_csv_load(spark, write(f"{scratch}/a", "1.csv", "day,precip_in\n2024-05-01,1\n"))
    with pytest.raises(ValueError, match="irrigation_amount"):
        jobs.irrigation_csv_load(spark, write(f"{scratch}/b", "1.csv", "date\n2024-05-01\n"))
    row, = jobs.irrigation_csv_load(spark, write(f"{scratch}/c", "3.csv", 'notes,date,irrigation_amount\n"dry, ""very""",2024-05-01,0.7\n')).collect()
    assert (row.site_id, row.irrigation_amount, row.notes, row.field_name) == (3, 0.7, 'dry, "very"', None)

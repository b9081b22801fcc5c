"""Batch loads of person records and nested bookings: replace, append, merge, history, incremental."""

from __future__ import annotations

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck, rows_from_duck, rows_from_spark
from ridelake.operators import loading
from ridelake.plans import people
from ridelake.plans.sql import query_sql

PEOPLE = ["people_load_replace", "people_load_append", "people_load_merge", "people_change_history"]


@pytest.mark.parametrize("name", PEOPLE)
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_people_loads_match_reference_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    df = getattr(people, name)(spark, path)
    assert_same_rows(rows_from_spark(df), rows_from_duck(duck(path), query_sql(name)))


def test_small_people_batches(spark, tmp_path):
    batch1 = spark.createDataFrame([(i, f"p{i}", 25 + i, "c") for i in range(1, 6)], "ID long, Name string, Age long, City string")
    batch2 = spark.createDataFrame([(i, f"p{i}", 30 + i, "c", "job") for i in range(3, 9)],
                                   "ID long, Name string, Age long, City string, Occupation string")
    root = str(tmp_path)
    t = loading.load_replace(spark, batch1, "people_small", root + "/r")
    assert t.count() == 5 and t.agg({"Age": "sum"}).first()[0] == 140
    loading.load_append(spark, batch1, root + "/a")
    appended = loading.load_append(spark, batch2, root + "/a")
    assert appended.count() == 11 and appended.agg({"Age": "sum"}).first()[0] == 353
    assert appended.where("Occupation IS NULL").count() == 5
    loading.load_merge(spark, batch1, "people_merged", root + "/m", ["ID"])
    merged = loading.load_merge(spark, batch2, "people_merged", root + "/m", ["ID"])
    assert merged.count() == 8 and merged.agg({"Age": "sum"}).first()[0] == 266
    assert merged.where("ID = 3").first().Age == 33


def _expected_bookings(path: str):
    lines = pd.read_parquet(f"{path}/booking_lines.parquet")
    parents, rejects = [], 0
    for r in lines.itertuples():
        if not r.line.strip():
            continue
        try:
            obj = json.loads(r.line)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            rejects += 1
            continue
        parents.append((r.file_name, r.line_no, r.received_at, obj))
    return parents, rejects

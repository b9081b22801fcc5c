"""The paged source: what lies behind the first empty page, and requests that fail."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from ridelake.sources.paged import paged_source

SCHEMA = T.StructType([T.StructField("page", T.IntegerType()), T.StructField("text", T.StringType())])


@pytest.mark.parametrize("readers", [1, 3, 8])
def test_nothing_behind_the_first_empty_page_is_read(spark, tmp_path, readers):
    fetch = lambda page: [] if page in (6, 13) or page > 20 else [{"page": page, "text": "a"}, (page, None)]
    found = paged_source(spark, fetch, SCHEMA, f"{tmp_path}/pages", readers)
    assert sorted((r.page, r.text or "") for r in found.collect()) == [(p, t) for p in range(1, 6) for t in ("", "a")]


def test_an_empty_source_has_no_records(spark, tmp_path):
    assert paged_source(spark, lambda page: [], SCHEMA, f"{tmp_path}/pages").count() == 0


def test_every_core_reads_pages_and_all_types_arrive(spark, tmp_path):
    fields = "n long, price double, name string, day date, at timestamp_ntz, ok boolean"
    day, at = dt.date(2024, 2, 29), dt.datetime(2024, 2, 29, 23, 59, 59, 123456)
    given = [(None,) * 6, (1 << 40, 0.5, "ä", day, at, True), {"n": 3, "name": 4.5, "ok": False}, {"name": True, "other": 1}]
    expected = [(None,) * 6, given[1], (3, None, "4.5", None, None, False), (None, None, "true", None, None, None)]
    for name, more, value in (("plain", "", ()), ("nested", ", tags array<string>", (["x"],))):
        pages = [[r | {"tags": ["x"]} if isinstance(r, dict) and value else r if isinstance(r, dict) else (*r, *value)] for r in given]
        found = paged_source(spark, lambda page: pages[page % 4] if page <= 40 else [], T.StructType.fromDDL(fields + more), f"{tmp_path}/{name}")
        assert sorted(map(tuple, found.collect()), key=str) == sorted([(*r, *value) for r in expected * 10], key=str)
        assert len(found.inputFiles()) == spark.sparkContext.defaultParallelism


def test_a_failed_request_fails_the_read(spark, tmp_path):
    def fetch(page):
        if page == 3:
            raise ConnectionError("page 3 can't be fetched")
        return [(page, "a")] if page < 9 else []

    with pytest.raises(Exception, match="page 3 can't be fetched"):
        paged_source(spark, fetch, SCHEMA, f"{tmp_path}/pages", 2)

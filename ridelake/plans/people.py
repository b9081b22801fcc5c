"""Person records delivered in successive load batches: replace, append, merge and history.

The batches carry ``load_no`` (1, 2, ...) in load order. ``Occupation`` is absent
from the early loads (null there) and appears later, so appends evolve the schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import loading
from ridelake.sources.tables import read_table
from ridelake.workspace import Workspace

PERSON_COLUMNS = ("ID", "Name", "Age", "City", "Occupation")


def batch(people: DataFrame, load_no: int) -> DataFrame:
    """One load's rows as delivered: without ``Occupation`` while that field did not exist yet."""
    rows = people.where(F.col("load_no") == load_no)
    has_occupation = rows.where(F.col("Occupation").isNotNull()).limit(1).count() > 0
    cols = PERSON_COLUMNS if has_occupation else PERSON_COLUMNS[:-1]
    return rows.select(*cols)


def load_numbers(people: DataFrame) -> list[int]:
    return [r.load_no for r in people.select("load_no").distinct().orderBy("load_no").collect()]


def _as_person_table(df: DataFrame) -> DataFrame:
    for c in PERSON_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df


def people_load_replace(spark: SparkSession, folder: str, last_load: int = 1) -> DataFrame:
    """Run loads 1..last_load, each replacing the table."""
    ws = Workspace.for_run(spark, "people_load_replace")
    people = read_table(spark, folder, "people_batches")
    table = ws.table("people")
    out = None
    for n in range(1, last_load + 1):
        out = loading.load_replace(spark, batch(people, n), table, ws.path("people"))
    return _as_person_table(out).select(*PERSON_COLUMNS)


def people_load_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append every load in order; the table keeps duplicates and gains Occupation on the way."""
    ws = Workspace.for_run(spark, "people_load_append")
    people = read_table(spark, folder, "people_batches")
    location = ws.path("people_appended")
    out = None
    for n in load_numbers(people):
        rows = batch(people, n).withColumn("load_no", F.lit(n))
        out = loading.load_append(spark, rows, location)
    return _as_person_table(out).select(*PERSON_COLUMNS, "load_no")


def people_load_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every load in order on ID; each new row replaces the stored row whole."""
    ws = Workspace.for_run(spark, "people_load_merge")
    people = read_table(spark, folder, "people_batches")
    out = None
    for n in load_numbers(people):
        out = loading.load_merge(spark, _as_person_table(batch(people, n)), "people", ws.path("people"), ["ID"])
    return out.select(*PERSON_COLUMNS)


def people_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per person version with its validity range in load numbers."""
    people = read_table(spark, folder, "people_batches")
    return loading.change_history(people, ["ID"], "load_no", ["Name", "Age", "City", "Occupation"])

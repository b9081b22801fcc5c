"""A paged record source as a Spark Python data source.

Pages are numbered 1, 2, ... and count up to the first empty page. Reader i of n fetches pages i, i + n, ... on an
executor until one is empty, so pages are downloaded in parallel, each once, and no record passes through the driver.
What was fetched is stored with its page number. The page that a reader found empty is n behind its last one with records;
the lowest of these is the first of all, and records behind it are left out. A failed request fails its task, and the read once Spark's retries are used up.

The fetch function is injected: it takes a page number and returns a list of records (dicts or tuples in schema order),
and must be picklable.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ridelake.session import ship_package

Fetch = Callable[[int], Sequence]

_counter = itertools.count()


PAGE = "__page"
#: Values of these types go to Spark as Arrow columns, many times faster than row by row.
PLAIN = {T.BooleanType: pa.bool_(), T.ByteType: pa.int8(), T.ShortType: pa.int16(), T.IntegerType: pa.int32(), T.LongType: pa.int64(), T.FloatType: pa.float32(),
         T.DoubleType: pa.float64(), T.StringType: pa.string(), T.DateType: pa.date32(), T.TimestampNTZType: pa.timestamp("us")}


def _text(value) -> str | None:
    """A value of a text column, as Spark writes it."""
    return value if value is None or isinstance(value, str) else str(value).lower() if isinstance(value, bool) else str(value)


class _PagedReader(DataSourceReader):
    """Rows of a page number and a record's fields; ``columns`` are their Arrow types if all are ``PLAIN``."""

    def __init__(self, fetch: Fetch, names: list[str], partitions: int, columns: pa.Schema | None):
        self.fetch, self.names, self.parts, self.columns = fetch, names, partitions, columns

    def partitions(self) -> Sequence[InputPartition]:
        return [InputPartition(i) for i in range(self.parts)]

    def read(self, partition: InputPartition) -> Iterator[tuple] | Iterator[pa.RecordBatch]:
        page = partition.value + 1
        while records := self.fetch(page):
            rows = [(page, *(map(record.get, self.names) if isinstance(record, dict) else record)) for record in records]
            if self.columns is None:
                yield from rows
            else:
                values = zip(self.columns, zip(*rows, strict=True), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(map(_text, v) if pa.types.is_string(c.type) else v, c.type) for c, v in values], schema=self.columns)
            page += self.parts


def paged_source(spark: SparkSession, fetch: Fetch, schema: T.StructType, landing: str, partitions: int | None = None) -> DataFrame:
    """All records up to a paged source's first empty page, fetched into the new folder ``landing``.

    ``partitions`` is the number of readers that fetch in parallel, by default one for each core."""
    ship_package(spark)
    readers = partitions or spark.sparkContext.defaultParallelism
    source = f"ridelake_paged_{next(_counter)}"
    rows = T.StructType([T.StructField(PAGE, T.LongType()), *schema.fields])
    names = schema.fieldNames()
    plain = all(type(f.dataType) in PLAIN for f in schema.fields)
    columns = pa.schema([(f.name, PLAIN[type(f.dataType)]) for f in rows.fields]) if plain else None

    class PagedSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source

        def schema(self) -> T.StructType:
            return rows

        def reader(self, schema: T.StructType) -> DataSourceReader:
            return _PagedReader(fetch, names, readers, columns)

    spark.dataSource.register(PagedSource)
    spark.read.format(source).load().write.parquet(landing)
    landed = spark.read.schema(rows).parquet(landing)
    last = dict(landed.groupBy((F.col(PAGE) - 1) % readers).agg(F.max(PAGE)).collect())
    first_empty = min(last.get(i, i + 1 - readers) + readers for i in range(readers))
    return landed.where(F.col(PAGE) < first_empty).drop(PAGE)

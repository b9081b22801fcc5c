"""ridelake: city-taxi trip and ride-event data jobs on Apache Spark.

The package rebuilds a taxi ELT chain as DataFrame operators:

    raw trip files -> type, rename, clean -> replace / append / merge loads
        -> staging (dedup, keys, decimals) -> facts (union + zone lookups)
        -> revenue reports, data tests, tip model
    ride messages -> decode -> branch / keyed count / windowed count

Sub-packages:

* ``sources``   readers: typed CSV, Parquet, JSON lines, period scans, paged sources, JDBC.
* ``sinks``     writers and table layout: partitioned, clustered, run-keyed paths, backfills.
* ``functions`` column expressions (payment decode, surrogate keys, durations, ...).
* ``operators`` generic DataFrame operators (cleaning, joins, dedup, loads, data quality).
* ``plans``     the taxi models and reports composed from the operators.
* ``streaming`` Structured Streaming jobs over a broker-shaped ride topic.
* ``ml``        the tip regression model.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

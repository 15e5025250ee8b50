"""Market time-series analytics on Spark.

The package turns landed market data (chart payloads, a stream of metric
points and hourly bar loads) into clean, keyed tables; repairs missing
values; derives technical indicators and a fear/greed index; trains and
evaluates up/down direction classifiers over 1h, 1d and 7d horizons; and
scores served forecasts, request logs and data quality.  Every operator is a
``DataFrame -> DataFrame`` function over any number of series, keyed by
``(symbol, currency)`` and ordered by time.

Layout:

* ``functions``  column expressions (scalar functions)
* ``sources``    readers for the landed tables and their cleaning rules
* ``operators``  reusable series operators (positions, windows, imputation,
                 resampling, classifiers)
* ``plans``      end-to-end jobs that read tables and return results
* ``streaming``  incremental versions of the ingest and scoring jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

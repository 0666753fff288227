"""voltaic: Spark-native analytics for daily electricity-usage readings.

The library turns raw reading lines, as field gateways deliver them, into a
clean ``readings`` table and answers the questions a grid analyst asks of it:
national and regional trends, state rankings and shares, seasonality, the fall
and recovery of demand around a disruption, data-quality audits of the feeds,
site-level restatements and gaps, streaming updates and approximate answers for
very large volumes.

Every operator is a lazy ``DataFrame -> DataFrame`` function, so Catalyst plans
whole pipelines and nothing is pulled through the Spark driver.

Subpackages:

* ``voltaic.functions``: column expressions (date buckets, exact sums, rounding
  rules, validation rules).
* ``voltaic.sources``: readers for the landed tables and a snapshot store for
  tables the jobs write.
* ``voltaic.operators``: the analytical operators.
* ``voltaic.plans``: end-to-end jobs that read tables from a folder, run
  operators and write results.
* ``voltaic.streaming``: Structured Streaming versions of the load and of the
  running aggregates.
"""

__version__ = "0.1.0"

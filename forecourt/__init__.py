"""forecourt: vehicle-listing analytics on Spark.

The package cleans dealer listing feeds (tables, CSV files or ZIP archives of CSV),
derives days on market, trains and applies a random-forest asking-price model,
summarises listings by stock number, publishes a serving table keyed by VIN and
prices whole tables of quote requests by the listing nearest in mileage.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can prune, push down and plan the shuffles; jobs in
:mod:`forecourt.plans` and :mod:`forecourt.streaming` compose them and own the
reads and writes.
"""

__version__ = "0.1.0"

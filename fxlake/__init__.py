"""fxlake: Spark jobs for daily currency-quote feeds.

The package fetches and lands JSON quote feeds, loads them incrementally into a
schema-on-read raw table, turns raw records into typed and deduplicated quote
rows, derives per-currency time-series metrics and runs declared data checks.
Every job is a DataFrame-to-DataFrame function, so Spark plans and distributes
the work.

Sub-packages:

* ``functions``  column expressions (JSON field typing, keys, time, text).
* ``sources``    readers and writers (tables, landing files, the quote endpoint).
* ``operators``  reusable DataFrame operators (newest delivery per key, blocked
  series windows, checks, sketches, sampling).
* ``plans``      the models and jobs built from the operators.
* ``streaming``  Structured Streaming versions of the loading and model jobs.
"""

__version__ = "0.1.0"

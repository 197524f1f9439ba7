"""playrank: implicit-feedback recommendation and device-fleet analytics on Spark.

The package is a set of plain DataFrame functions grouped by role:

* ``playrank.sources``   readers for raw text exports, typed tables and versioned stores
* ``playrank.operators`` relational building blocks (alias resolution, rating merges,
  ALS training and scoring, AUC evaluation, device state, registries, hierarchies)
* ``playrank.functions`` column-level cleaning jobs (validation, text repair, calendars)
* ``playrank.plans``     end-to-end jobs that read a folder of tables and return a result
* ``playrank.streaming`` Structured Streaming versions of the refresh and fleet jobs
"""

__version__ = "0.1.0"

"""orgyard: workforce and forum analytics as Spark DataFrame jobs.

The package answers fixed business questions over an employee table, a
department table, forum posts, recommendation requests and raw landed text
files.  Every job is a function that takes DataFrames (or a folder of Parquet
tables) and returns a lazy DataFrame, so Catalyst plans the whole job and the
caller decides where the result goes.

Layout:

* ``sources``   -- typed table readers, landed-text ingest, text sinks
* ``functions`` -- column expressions (text cleaning, integer and date parsing)
* ``operators`` -- reusable table operators (dedup, ordering, hierarchy walks,
  co-occurrence counting)
* ``plans``     -- the end-to-end jobs
* ``streaming`` -- incremental versions of jobs on Structured Streaming
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

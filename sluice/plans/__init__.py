"""Pipelines and reports.

Each module has three layers:

* transforms, ``DataFrame -> DataFrame`` (or ``Column`` builders), which hold
  the logic and serve batch and streaming alike;
* ``*_job(spark, root, ...)`` functions where a job also writes outputs or
  keeps state (their folders default to fresh ones under the session's work
  folder);
* ``*_query(spark, root)`` functions, which read the named Parquet tables under
  ``root``, run the job with its standard parameters and return the result.
"""

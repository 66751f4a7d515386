"""belated: delayed-feedback conversion analytics on Apache Spark.

A click may convert hours or weeks after it happens, so a click without a
conversion yet may still turn positive.  This package turns click and
conversion data into labelled training samples under a family of waiting and
duplication policies, encodes features, computes bias-correcting losses, fits
and scores linear conversion models across a cluster, and evaluates methods in
walk-forward backtests with exact ROC AUC, PR AUC and log loss.

Sub-packages:

* ``sources``   - typed readers and writers: click log, prediction log, live
  feeds, model parameter tables, partitioned sample tables.
* ``functions`` - numerically stable Column expressions and the small NumPy
  kernels used inside training tasks.
* ``operators`` - DataFrame -> DataFrame operators: features, labels, sample
  policies, datasets, losses, metrics, slicing, scoring, reports, training.
* ``plans``     - whole jobs composed from the operators, each a function of
  ``(spark, data_dir)`` that reads the named tables and returns a DataFrame.
* ``streaming`` - Structured Streaming ingestion and live labelling.
"""

__version__ = "0.1.0"

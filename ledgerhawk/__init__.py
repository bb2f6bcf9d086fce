"""ledgerhawk: payment-risk analytics on Spark.

Cleans payment feeds, derives per-customer behavioural features, trains a
random forest and an isolation forest, blends their scores into risk levels
with readable reasons, evaluates models, and raises and tracks alerts, all as
DataFrame operators, ``pyspark.ml`` stages and Structured Streaming jobs.

Layout:

* ``functions``  column expressions (time parsing, flags, risk levels, hashes)
* ``sources``    declared schemas, readers, writers and dataset detection
* ``operators``  DataFrame-to-DataFrame operators (features, metrics, alerts,
                 ordering, sampling, models)
* ``plans``      end-to-end jobs of ``(spark, tables_dir)`` returning a DataFrame
* ``streaming``  Structured Streaming jobs
"""

__version__ = "0.1.0"

"""civicpulse: a Spark-native pipeline for city service-request records.

Stages, each a set of DataFrame-to-DataFrame operators plus a job that wires them:

* ``sources``    read the landed raw layer, the fetch log, JSON landing files and the remote endpoint
* ``operators``  validation, record history, monitoring, text features, classifier, serving
* ``plans``      ready-made queries over a folder of tables, each ``f(spark, data_dir) -> DataFrame``
* ``streaming``  Structured Streaming forms of ingestion-time validation and monitoring
* ``functions``  column expressions shared by all of them (normalisation, lenient parsing, rounding)
"""

__version__ = "0.1.0"

"""riskweave: account feature engineering and risk scoring on Spark.

The library turns account profiles and request logs into per-account features
(category encodings, IP prefixes, measure crosses, group statistics, request
timing and sequence embeddings), trains cross-validated boosted trees with
MLlib and produces per-account risk labels, metrics and feature importances.

Every step is a function from DataFrames to DataFrames so that Catalyst can
plan, prune and push down across steps.  Sub-packages:

* ``sources``   - declared schemas, readers, CSV scan/sink, ingestion jobs
* ``functions`` - column-expression helpers (IP prefixes, version order, ...)
* ``operators`` - the reusable DataFrame operators
* ``plans``     - jobs of ``(spark, root)`` that read the tables and compose operators
* ``streaming`` - Structured Streaming and incremental (file-at-a-time) jobs
"""

__version__ = "0.1.0"

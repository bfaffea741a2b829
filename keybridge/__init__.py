"""keybridge: load, reconcile and integrate tabular data that use different key systems.

The library is organised as Spark DataFrame operations:

* ``keybridge.functions``  column expressions for cleaning and typing raw text
* ``keybridge.sources``    CSV, workbook and Parquet readers and writers
* ``keybridge.operators``  generic operators: schema conformance, dense ids,
                           key translation, profiles, top-k and check suites
* ``keybridge.plans``      the food-composition warehouse built from them
* ``keybridge.streaming``  incremental file ingestion with Structured Streaming
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

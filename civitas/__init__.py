"""Urban service-request analytics on Spark.

Sub-packages:

- ``functions``: column expressions (date parsing, text normalisation, calendar parts).
- ``sources``: readers and writers (export CSV lines, Parquet tables, versioned outputs).
- ``operators``: reusable DataFrame operators (top-k, contingency, ranks, clustering, learning).
- ``plans``: the named jobs over the ticket tables, each a function of ``(spark, data_dir)``.
- ``streaming``: incremental ingestion of export files as they arrive.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

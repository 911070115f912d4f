"""marketlens: Spark analyses of in-game purchases and of flats listed for sale.

The package is organised by layer:

* ``sources``   – declared table schemas, schema-checked readers, result writers;
* ``functions`` – column expressions (strict date parsing, safe ratios, labels);
* ``operators`` – reusable DataFrame operators (exact discrete percentiles,
  outlier trimming, global equal-size tiles, ranking, sessions, sketches);
* ``plans``     – the analyses themselves, one function per analysis over DataFrames;
* ``streaming`` – Structured Streaming versions of the ingest and monitoring jobs;
* ``jobs``      – one ``(spark, root) -> DataFrame`` entry point per analysis.
"""

__version__ = "0.1.0"

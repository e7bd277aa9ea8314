"""orderlens: Spark-native analytics over an online shop's orders and payments.

The library is a set of ``DataFrame -> DataFrame`` operators (``operators``),
readers and parsers for the raw delivery formats (``sources``), safe
publishing of results (``sinks``), reusable column expressions
(``functions``), whole jobs composed from them (``plans``) and Structured
Streaming variants (``streaming``). The caller owns the ``SparkSession``.
"""

__version__ = "0.1.0"

"""tillstar: retail sales extracts to validated star schemas on Spark.

Raw till and web-shop extracts land in bronze under a declared schema, are
cleaned into silver (dedup, trimming, strict date parsing, exact pricing)
and published as gold dimensions and facts, with load logs and
data-quality, reconciliation and audit jobs. Every step is a DataFrame
transformation built from native Spark expressions.
"""

__version__ = "0.1.0"

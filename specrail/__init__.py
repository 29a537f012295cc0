"""specrail: configuration-driven batch and streaming ETL on Spark DataFrames.

Every operator is a plain function on DataFrames (``specrail.operators``,
``specrail.functions``); job descriptions (``specrail.plans``) chain them,
read sources (``specrail.sources``) and write targets (``specrail.sinks``).
Loads that rewrite a target (``specrail.loads``) and stream jobs
(``specrail.streaming``) write each batch as one Parquet partition, so that a
stopped run can resume without exposing half-written data.
"""

__version__ = "0.1.0"

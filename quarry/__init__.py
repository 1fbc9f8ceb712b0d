"""quarry: table and stream mining on Spark.

Association rules, recommenders, data profiling, feature selection, model
training and evaluation, text and sentiment analytics, sensor-series
analysis, detection post-processing and vector retrieval, all expressed as
DataFrame -> DataFrame functions over Spark SQL, MLlib and Structured
Streaming.

Layout:
    quarry.sources    readers, declared schemas, ingest jobs and sinks
    quarry.functions  column expressions (hash splits, tokenizers, arrays)
    quarry.operators  reusable DataFrame operators (rules, similarity, ...)
    quarry.plans      named jobs over a folder of Parquet tables
    quarry.streaming  Structured Streaming jobs
"""

__version__ = "0.1.0"

"""tessera: Spark-native data work around classification models.

Building labelled datasets from file listings and metadata, profiling them,
making exact and repeatable splits, preprocessing and augmenting image tables,
fitting and batch-scoring models, grouped evaluation metrics and training-log
analysis -- all as plain functions over Spark DataFrames.
"""

__version__ = "0.1.0"

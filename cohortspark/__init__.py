"""Cohort analytics on Spark.

Turns high-frequency wrist-sensor series into per-subject activity features, profiles
and cleans wide participant tables with many missing values, imputes them, rebalances
rare classes, and fits and evaluates models of an ordinal severity outcome.  Every
operator is a DataFrame transformation whose data work runs on Spark executors; the
Spark driver only ever holds small summaries (moments, Gram matrices, model weights).
"""

__version__ = "0.1.0"

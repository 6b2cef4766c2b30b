"""sparkwright: Spark-native data work around machine learning.

Cleaning and profiling tables, building panel, text and sequence features,
splitting without leakage, fitting and stacking models, and evaluating them
with diagnostic, survival and treatment-effect statistics. Every operator is
a DataFrame transformation (or an MLlib estimator) whose core runs on Spark.
"""

__version__ = "0.1.0"

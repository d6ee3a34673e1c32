"""strata: statistical learning on Spark DataFrames.

Cleaning, profiling, reproducible splits and resamples, feature steps,
linear / penalised / logistic / nearest-neighbour models, tuning by
cross-validation, evaluation and explanation, all expressed as Spark
DataFrame jobs so that row-level work runs on executors and only results
sized by columns, levels, folds or candidates reach the driver.
"""

__version__ = "0.1.0"

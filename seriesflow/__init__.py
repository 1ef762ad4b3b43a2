"""seriesflow: time-series preparation, forecasting and model bookkeeping on Spark.

The library turns raw market-bar deliveries into clean, positioned series,
cuts them into sliding windows, scores forecasters per series and split,
reads and writes TFRecord files as Spark data sources, trains small neural
forecasters inside Spark tasks and keeps fitted models in a registry table.

Every operator is a function from DataFrames to a DataFrame, so plans stay
lazy and Catalyst sees the whole job.
"""

__version__ = "0.1.0"

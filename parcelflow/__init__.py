"""parcelflow: order-fulfilment analytics on Spark.

Loads a marketplace's operational tables into dated Parquet batches, keeps
current (silver) tables, builds item-grain delivery facts (gold), and answers
delivery, risk, profiling and data-quality questions as DataFrame plans.
"""

__version__ = "0.1.0"

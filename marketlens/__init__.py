"""Order analytics for an online marketplace, built on Spark DataFrames.

The library reads the marketplace's raw exports (orders, order items, customers,
payments, reviews, products and a category translation lookup), cleans and joins
them, derives fulfilment times and publishes summary tables ("marts") about daily
sales, customers, products, categories, sellers, payments, reviews, freight and
delivery.  Every step is a plain function over DataFrames, so each can be run,
tested and reused on its own; ``marketlens.plans`` holds ready-made jobs that take
a SparkSession and the folder holding the raw tables.
"""

__version__ = "0.1.0"

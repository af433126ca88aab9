"""tripmart: a monthly yellow-taxi trip warehouse on Spark.

Land raw monthly batches, check their quality, clean and enrich trips, model
them as a star schema, report on revenue and demand, and publish over JDBC.
See the README for the layout and for how to run it.
"""

__version__ = "0.1.0"

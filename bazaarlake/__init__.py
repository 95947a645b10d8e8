"""Product-catalog analytics on Spark.

Cleans raw marketplace listings, loads them into star and snowflake
warehouses, reports on data quality, answers OLAP questions about revenue,
ratings and prices, segments products with K-Means and DBSCAN, and trains
revenue and rating models. Every job is a Spark DataFrame plan.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python functions that run inside tasks (the pairwise and training
# kernels) are shipped with their code, so executors need no installed copy
# of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

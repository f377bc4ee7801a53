"""Customer segmentation: feature scaling, PCA, clustering, evaluation metrics and personas.

"Points" are rows with the twelve standardised features. Every pass over them runs in Spark.
Models with few centres are inlined in the query plan as literals; larger ones remain DataFrames.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

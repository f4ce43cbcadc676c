"""Operators that turn raw text, web pages and embeddings into training data for language models.

Spark handles partitioning and shuffling; tasks process the rows with Arrow and NumPy.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

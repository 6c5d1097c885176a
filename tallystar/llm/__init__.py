"""Prepare text corpora for language model training: filtering, deduplication, scoring, mixing and packing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

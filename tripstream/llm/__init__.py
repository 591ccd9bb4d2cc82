"""Corpus preparation: deduplication, filtering, scoring, mixing and sharding of text documents."""

import sys

from pyspark import cloudpickle

# Functions that run in Spark's Python workers travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

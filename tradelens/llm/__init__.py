"""Preparation of text corpora for language-model training, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Ship these modules' code with the tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

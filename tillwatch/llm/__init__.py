"""Text preprocessing for language-model training: filtering, deduplication, decontamination, redaction and packing.

Each operator is a module of DataFrame functions; ``queries`` applies them to a directory of tables, and
``kernels`` holds the array code that runs on executors. No other part of the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn crawled pages and raw documents into a training corpus."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed. Task code must therefore
# reference only functions and constants from this subpackage, and never a module object.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

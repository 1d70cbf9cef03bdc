"""Operators that prepare a text corpus for training a language model; see the README in this folder."""

from pyspark import cloudpickle

import ledgerlens

# Pickle library code by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(ledgerlens)

"""vendorlens: find purchases that do not fit their vendor, on Spark.

The library screens every vendor's purchase lines by PCA reconstruction
error of their text embeddings, sends only vendors with a flagged line to a
pluggable language-model judge, parses and saves the judge's verdicts, and
evaluates judges against labelled product lists. Every stage is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers by value, so executors do
# not need the package installed to run its pandas functions.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

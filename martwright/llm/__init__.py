"""Text corpus preprocessing for language model training.

Operators take documents as a DataFrame with an integer ``doc_id`` and a string ``text``. Other
columns may have any name. Null text is treated as an empty string, and an empty input produces
an empty result. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

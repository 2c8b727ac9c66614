"""Operators that prepare a corpus for training a language model. Nothing else in the library depends on them.

Operators that evaluate or transform rows return every input row with their result columns added. As with
``withColumn``, an input column of the same name is replaced, and all others pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's NumPy code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preprocessing for language model training.

Operators take DataFrames and select only the columns they need, so extra columns never cause name
collisions. Null text is treated as an empty string, and empty input produces empty output. The
rest of the library does not import this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

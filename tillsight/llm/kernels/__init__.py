"""Array kernels that run on executors, one batch or block at a time. They import nothing else from the library."""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so that the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its task code is pickled by value and shipped
with each job, so executors need NumPy and Arrow but do not need stocklens installed.
"""

from pyspark import cloudpickle

import stocklens

cloudpickle.register_pickle_by_value(stocklens)

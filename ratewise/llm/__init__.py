"""Training-data preparation on Spark: cleaning, deduplication, scoring, mixing and tokenising documents.

Every operator takes a DataFrame whose columns can be named by the
caller and returns a DataFrame.  ``jobs`` applies them to the landed
tables ``documents`` and ``conversations``.
"""

import sys

from pyspark import cloudpickle

# Python workers may not have this package on their path: its code travels with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

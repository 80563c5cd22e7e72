"""Text corpus preparation for LLM training: filtering, deduplication, scanning, mixing and formatting.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle worker code by value so it ships with each task and executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preparation for language models: filtering, deduplication, search, formatting, mixing and tokenization.

All operators follow the same conventions. Unused columns pass through unchanged regardless of their names, and output
columns overwrite input columns of the same name. Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text preprocessing for language model training: extraction, filtering, deduplication, decontamination and mixing.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need the numeric libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

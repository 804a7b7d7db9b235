"""Text preprocessing for language model training: extraction, filtering, tokenization and search.

Nothing else in Holdfast depends on this subpackage. ``holdfast.llm.queries`` applies each operator
to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its dependencies installed but not Holdfast.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

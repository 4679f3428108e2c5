"""Corpus preparation for language model training: extraction, filtering, scoring, search and packing.

Each operator reads only its documented columns, so other columns can have any name. Null text is treated
as an empty string, long texts are never truncated, and empty input produces an empty result.
The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

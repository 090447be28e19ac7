"""Text corpus preparation for language model training.

Each module implements one DataFrame operator; :mod:`halfstar.llm.jobs` applies them to the tables
in a data directory. :mod:`halfstar.llm.corpus` documents the conventions they share.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Spark jobs for a vehicle fleet's sensor recordings: catalog, merge, sync, labelling and transfer."""

import sys

from pyspark import cloudpickle

# Ship this package's functions inside task closures, so executors need no install of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

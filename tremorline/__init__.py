"""Load, refine and analyse a feed of seismic events with PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few executor-side helpers by value, so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

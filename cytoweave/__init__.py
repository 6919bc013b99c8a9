"""Single-cell count analysis on Spark: normalise, select genes, embed, find neighbours, cluster."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value, so executors need only numpy,
# pandas and pyarrow, not an installation of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

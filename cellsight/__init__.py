"""cellsight: Spark jobs for rechargeable-cell fleets.

Raw cycler samples become per-cycle tables with state of health (SOH) and
remaining useful life (RUL); trailing, lagged and electrochemical-curve
features are derived from them; lifetime models are trained, evaluated and
applied in batch or on streams. Every function takes and returns Spark
DataFrames, so the work is planned by Catalyst and spread over executors.
"""

import sys

from pyspark import cloudpickle

# Python functions of this package that run on executors (pandas UDFs, state
# functions) are shipped with the task by value, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

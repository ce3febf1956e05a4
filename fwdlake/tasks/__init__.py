"""Python helpers that run inside Spark tasks.

They do not depend on the rest of the library and are pickled by value, so executors do not need it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""A site-compliance warehouse on Spark.

Ingests a regulator's exports of manufacturing certificates and non-compliance reports (NCRs),
matches their sites to a master registry, and notifies the clients who buy from those sites.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task-side helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

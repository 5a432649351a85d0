"""Text-corpus operators: extraction, filtering, deduplication, mixing, sharding.

``stockwise.llm.queries`` holds one job per operator over the tables
``documents``, ``pages`` and ``benchmark``; the modules beside it hold the
operators with their general interfaces.
"""

import sys

from pyspark import cloudpickle

# Column functions of this package travel to executors with their code, so a
# cluster needs no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

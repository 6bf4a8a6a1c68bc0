"""rillet: the distinct-numbers and top-words stream jobs, and their analytics, on Spark.

`rillet.functions` holds column expressions (tokens, numbers, keywords), `rillet.operators`
DataFrame operators over recorded streams, `rillet.plans` chain and scan helpers,
`rillet.sources` table readers and stream sources, `rillet.streaming` the Structured
Streaming jobs, and `rillet.queries` the named queries over a folder of recorded tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few pandas functions that run on executors are shipped by value, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

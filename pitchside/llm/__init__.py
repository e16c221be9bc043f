"""Jobs that prepare text corpora for training language models.

Executors need no installed copy of this package: functions of its modules
travel with the job.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

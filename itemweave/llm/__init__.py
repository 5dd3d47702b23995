"""Text and embedding operators for preparing language-model training data.

Each module holds one operator and its query over stored tables.  Nothing
outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Workers may not have this package on their path, so its functions travel with
# the tasks that use them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preparation for language model training: filter, deduplicate, mix, pack and shard.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``; some also read
``source`` or ``lang``. All columns are nullable, and duplicate ids and rows are allowed. Extra columns
do not affect an operator. Operators that return their input rows pass extra columns through, unless
a name collides with an output column, in which case that column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

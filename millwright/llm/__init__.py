"""Text corpus preprocessing for language model training.

Unless stated otherwise, operators take a DataFrame with an integer ``doc_id`` and a ``text``
column. Other columns pass through, but are overwritten by output columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

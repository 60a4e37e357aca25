"""Text corpus preparation for language model training: filtering, deduplication and mixing.

Nothing else in the library depends on this package. Its executor-side functions are pickled by
value, so executors need numpy, pyarrow and zstandard, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

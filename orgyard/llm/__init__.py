"""Operators that prepare text, chat, page and vector tables for training
language models.  Nothing else in the package depends on them."""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

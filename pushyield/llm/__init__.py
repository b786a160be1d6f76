"""Preparation of large text corpora: scoring, de-duplication, redaction, mixing and encoding.

Functions that run inside Spark tasks travel with their code, so executors need
no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

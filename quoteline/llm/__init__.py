"""Preparing a text corpus for language-model training: one module per operator, ``jobs`` holds the ready-made runs."""

import sys

from pyspark import cloudpickle

# Functions that run on executors are sent with their code, so the library need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

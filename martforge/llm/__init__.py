"""Preparation of text corpora for model training: each module is one operator
over documents or web pages, and ``jobs`` runs them over a folder of tables.

The functions that tasks run travel with each job, so executors need the public
libraries these modules import, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

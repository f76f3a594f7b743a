"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents, conversations or
vectors; ``queries`` applies them to a folder of tables with the settings used in
production. All operators read only the columns they are given, so further columns
of a table, whatever their names, never matter.
"""

import sys

from pyspark import cloudpickle

# The functions of this package travel with the tasks that run them, so executors need
# NumPy and PyArrow but no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

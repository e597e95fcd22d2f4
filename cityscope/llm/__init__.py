"""Preparation of text corpora for training language models.

Each module holds one operation on a table of documents, pages or vectors:
the general operator, and a job of (spark, folder) that applies it to the
whole table under a folder.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the package's functions, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules["cityscope"])

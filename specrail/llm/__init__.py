"""Operators that prepare text for language-model training.

Each module holds one operator on a DataFrame of documents, pages or conversations;
:mod:`specrail.llm.corpus` applies them to whole tables.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the code they run, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

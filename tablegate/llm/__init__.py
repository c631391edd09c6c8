"""Prepare text corpora for training language models: filter, deduplicate, anonymise, tokenise, pack and search.

Operators take a DataFrame with ``doc_id`` and ``text``. They read only their documented columns, so other columns may
have any name. Null text is treated as empty, and empty input gives an empty result. Ids are not primary keys: rows
with null or duplicate ids are processed like any other, unless an operator documents otherwise.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

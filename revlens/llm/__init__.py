"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents: quality scoring, exact and near
deduplication, repeated-passage removal, benchmark decontamination, licence scanning,
language identification, source mixing, language-model scoring and tokenised output.
``queries`` applies them to a folder of tables.

Functions that run inside Python workers are shipped by value, so executors need this
package's dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

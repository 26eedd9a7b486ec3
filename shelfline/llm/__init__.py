"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames of documents: language
identification, personal data, URL rules, sharding, toxicity, benchmark
overlap, near and exact copies, source mixing, language-model scores, dataset
manifests, nearest vectors and repetitions within a text.
``jobs`` runs each of them over a folder of tables.

Conventions shared by all of them: a null text counts as empty; ids may be of
any type and may repeat or be null; columns an operator adds replace input
columns of the same name, and names that begin with an underscore are left to
the operators; an empty table gives an empty result.
"""

import sys

from pyspark import cloudpickle

# Python functions of this package travel with the job, so that executors
# need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

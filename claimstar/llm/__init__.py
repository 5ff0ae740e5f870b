"""Preparation of text corpora for training language models.

Every module holds one operator on DataFrames; :mod:`claimstar.llm.queries`
applies them to a folder of Parquet tables. Functions that run on executors are
sent there with the job, so this package need not be installed on them.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

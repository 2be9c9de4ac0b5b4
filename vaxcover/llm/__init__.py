"""Operators that prepare text corpora for training language models.

Python workers receive this package's task code with each job, so executors need only
PySpark, pandas, pyarrow, numpy and, for the token readers and writers, ``tokenizers``.
"""

from vaxcover.runtime import ship_with_tasks

ship_with_tasks(__name__)

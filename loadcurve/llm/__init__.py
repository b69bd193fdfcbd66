"""Text corpus preprocessing for language model training.

A corpus is a DataFrame with the columns ``doc_id`` (an integer) and ``text``. Unless an operator
documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- reports have one row per input row, even if ``doc_id`` is null or duplicated, and an empty corpus
  produces an empty report;
- any other columns, regardless of name, are ignored by reports and passed through by filters.

Results are lazy, but most operators eagerly run some jobs and write intermediate data under
``spark.checkpoint.dir``. Save results before the application exits.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

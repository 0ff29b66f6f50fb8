"""Text corpus preparation for language model training: filtering, deduplication, scoring, mixing and packing.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

- A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed and
  carriage return.
- Null text is treated as an empty string. Long texts are not truncated.
- Rows with a null ``doc_id`` are dropped. Rows are deduplicated by ``doc_id``, keeping the maximum ``text``.
- Other columns are never read, regardless of their names and values.
- An empty corpus produces an empty result with the usual schema.

Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor reruns only the current step.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

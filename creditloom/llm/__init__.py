"""Text corpus preparation for language model training: scrubbing, filtering, deduplication, tokenization, sharding.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

- the output has one row per input row, and is empty for an empty input;
- null text is treated as empty, and text is never truncated, regardless of length;
- a null ``doc_id`` is preserved, and sorts last wherever id order matters;
- other columns are ignored, so their names can't collide, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

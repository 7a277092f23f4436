"""Operators that turn a raw corpus into training data for language models.

Unless documented otherwise, ``docs`` is a DataFrame with ``doc_id`` and ``text`` columns, and:

- null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD;
- text is never truncated, regardless of length;
- null ids, duplicate ids and duplicate rows get no special handling;
- empty input produces an empty result with the usual schema;
- a report returns ``doc_id`` plus its own columns, while a filter preserves the input columns exactly, so
  extra columns may have any name. A filter that rewrites text also updates ``n_chars``, if present.

A *word* is a sequence of characters other than ASCII whitespace. *Packed ids* are token ids stored as one binary
value of little-endian unsigned 32-bit integers, which ``numpy.frombuffer(ids, "<u4")`` reads without copying.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn raw text into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise, null text is treated as
empty, each input row produces one output row, and empty input produces empty output. Reporting operators ignore all
other columns; operators that filter or rewrite documents pass them through unchanged, regardless of their names.

Executor-side code is pickled by value, so executors need its dependencies installed but not this package.
"""

import sys

from pyspark import cloudpickle

from patronmap import errors

cloudpickle.register_pickle_by_value(errors)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn a web crawl into LLM training data. Nothing else in the library depends on them.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Every operator processes the full text, treats
null text as an empty string, and returns an empty result for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so they ship with each task and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

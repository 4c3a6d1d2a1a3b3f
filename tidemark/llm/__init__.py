"""Operators for preparing language-model training data.

Each module holds one operator over a table of documents, pages or embeddings:
packing, mixing, sharding, line deduplication, language-model scoring, main
text of web pages, SimHash near-duplicates, document fingerprints, embedding
near-duplicates and toxicity. ``jobs`` applies them to a folder of tables.

Functions that run in Spark's Python workers are sent along with the job, so
executors need numpy, pyarrow and the tokenizer library, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Preparing text for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of a folder.  Nothing else in the library imports this package.

* ``toxicity``     severity of abuse, by ordinal regression
* ``lines``        removal of repeated and nearly repeated lines
* ``simhash``      groups of documents with close fingerprints
* ``mixing``       a corpus mixed to target weights per source
* ``packing``      token sequences of fixed length with little padding
* ``urls``         allow and block rules for web addresses
* ``credentials``  credentials in text, told apart from copied examples
* ``quality``      threshold rules on text statistics
* ``neighbours``   approximate nearest vectors
* ``licenses``     licence statements in text
* ``filter_audit`` how document filters interact, in every order
* ``main_text``    the article of a web page without what surrounds it
* ``infill``       documents reordered for learning to fill gaps
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions that run on executors carry their code along, so the package need not be installed there.
register_pickle_by_value(sys.modules[__name__])

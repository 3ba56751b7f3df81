"""Corpus preparation for language-model training, as Spark jobs.

One module for each operator:

* :mod:`~cinetally.llm.vector_search`   exact top-k search with KD-trees per shard;
* :mod:`~cinetally.llm.licenses`        licence templates matched by token automata;
* :mod:`~cinetally.llm.warc`            WARC archives, written and read back in byte ranges;
* :mod:`~cinetally.llm.mixing`          token budgets over a domain-language-source tree;
* :mod:`~cinetally.llm.fingerprints`    locally consistent parsing fingerprints;
* :mod:`~cinetally.llm.set_join`        n-gram Jaccard join with PartEnum signatures;
* :mod:`~cinetally.llm.language`        nearest-centroid language identification;
* :mod:`~cinetally.llm.packing`         length buckets of least padding, and batches;
* :mod:`~cinetally.llm.resampling`      importance resampling with n-gram models;
* :mod:`~cinetally.llm.repeats`         repeated word windows found by doubling lengths;
* :mod:`~cinetally.llm.hard_negatives`  hard negatives in blocks along a Hilbert curve;
* :mod:`~cinetally.llm.token_alignment` tokens of two tokenizers that cover the same bytes;
* :mod:`~cinetally.llm.url_filter`      address rules behind a blocked Bloom filter.

:mod:`~cinetally.llm.queries` applies each to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside tasks travel with their code, so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare text corpora for language-model training.

Each module holds one operator on a table of texts, pages or vectors:

- html_extraction: main text of web pages (boosted trees over DOM nodes)
- decontamination: benchmark passages in training documents (SQL functions only)
- pitman_yor: text log-probability under a hierarchical Pitman-Yor model of neighbouring words
- signature_join: groups of near-duplicate documents (signature trees)
- repeated_spans: passages already seen in an earlier document
- toxic_spans: toxic documents and the offsets of the toxic words (CRF)
- secrets: credentials, found by format and by randomness tests
- personal_data: e-mail addresses, phone, card and IP numbers
- byte_bpe: byte-level BPE token ids and back
- prefix_forest: approximate nearest neighbours of vectors
- importance_resampling: a sample that resembles target texts
- vector_duplicates: groups of near-duplicate vectors
- periodic_runs: stretches that repeat the same words over and over

`reports` applies each operator to the tables of a data folder.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the tasks, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

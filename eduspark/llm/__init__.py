"""Operators that prepare text corpora for language-model training: quality
filtering, exact and near de-duplication, repeated-passage removal, licence
scans, fingerprints, URL rules, source mixing, sharding and sequence packing.

Every operator takes and returns DataFrames; ``queries`` applies them to the
``documents`` and ``pages`` tables of a dataset folder."""

"""Prepare text corpora for training language models: extract, identify, deduplicate, score, mix, encode and shard.

Nothing else in Wakeline depends on this package. Its operators follow these conventions:

- Documents have ``doc_id`` and ``text`` columns. Both are nullable, and neither needs to be unique.
- Operators that return their input rows preserve all input columns, regardless of name. If an input column has the
  same name as an output column, it is overwritten.
- Empty input produces an empty result with the usual schema.
- Texts are processed in full, regardless of length.
"""

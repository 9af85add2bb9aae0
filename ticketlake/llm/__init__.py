"""Corpus preparation for language model training: cleaning, deduplication, tokenisation and data layout.

All operators follow these rules. See each operator's docstring for how it handles nulls, ties and duplicate rows.

* Texts are processed in full, regardless of length.
* Empty input produces an empty result with the usual schema.
* Columns an operator does not reference never affect it, regardless of their names or null values. Operators that
  pass rows through preserve these columns, unless an output column of the same name replaces one.
"""

"""Prepare a text corpus for training language models: filter, deduplicate, scan, encode, pack.

All operators follow these conventions, and each documents how they apply to its output:

- Null text is treated as an empty string, and text is never truncated.
- Every row is a separate document, even if it is a duplicate or has a null id.
- An operator reads only the specified columns. Columns listed in ``keep`` are passed through,
  unless an output column of the same name replaces them.
- Empty input produces an empty result with the usual schema.
"""

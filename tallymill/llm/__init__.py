"""Operators that prepare a corpus for training language models.

Nothing else in the library imports this package. It also requires ``xxhash`` and ``tokenizers``.

Document operators read the ``doc_id`` and ``text`` columns. Unless documented otherwise:

- null text is treated as empty, invalid UTF-8 is treated as U+FFFD, and text is never truncated;
- each row is processed independently, even if it is a duplicate or has a null id;
- other columns are preserved, except that an output column overwrites one of the same name;
- an empty input produces an empty result with the usual schema.
"""

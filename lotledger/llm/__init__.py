"""Operators that prepare a text corpus for training language models.

Each takes *documents*: any DataFrame with an integer ``doc_id`` and a string ``text`` column.
Unless documented otherwise, all operators handle edge cases the same way:

* Null text is treated as empty, and long text is never truncated.
* Every input row produces a result. Duplicate rows, duplicate IDs and null IDs are allowed.
* Empty input produces an empty result with the usual schema.
* Extra columns never collide with an operator's own columns, regardless of name. Reports omit
  them, and functions that filter or rewrite documents pass them through unchanged.
"""

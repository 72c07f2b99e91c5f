"""Operators that prepare a corpus for training language models.

Input documents have an integer `doc_id` and a `text` column. Other columns, regardless of name, are
ignored by reports and passed through unchanged by filters. Null text is treated as empty, and an
empty table produces an empty result. `queries` applies each operator to a directory of tables.
Nothing else in the library depends on this package.
"""

"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with ``doc_id``, ``text`` and, in some cases, ``lang``. The
rules below apply to all operators; see their docstrings for operator-specific behavior.

* Null text is treated as empty, and invalid UTF-8 bytes decode to U+FFFD. Text is never truncated.
* Operators read only their documented columns, so extra columns cannot collide with the output.
* Empty input produces an empty result with the usual output schema.
* *Row-wise* operators process every row, including duplicates and rows with a null id.
* *Keyed* operators need unique document ids. They drop rows with a null ``doc_id`` and deduplicate
  on it, keeping the row with the lexicographically greatest text.
"""

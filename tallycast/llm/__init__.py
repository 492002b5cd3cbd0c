"""Operators that turn a raw corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Each operator documents its own
edge cases, and all of them follow these rules:

- Null texts are treated as empty, and texts are never truncated.
- Operators that compare documents or assign positions use ``rows.deduplicate_by_id`` to keep one
  row per ``doc_id``, and drop null ids. The others process each row independently.
- An output column replaces an input column of the same name. No other names are reserved.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""

"""Operators that prepare a text corpus for training language models.

They take a DataFrame with ``doc_id`` and ``text`` columns, and handle edge cases consistently:

- Null text is treated as an empty string, and text is never truncated.
- Duplicate rows and duplicate or null ids are preserved, and each row gets its own result.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. An output column overwrites a pass-through column of the same name.
"""

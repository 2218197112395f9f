"""Operators that prepare a text corpus for language model training. The rest of the library does not depend on them.

Each takes a DataFrame with an integer `doc_id` column and a `text` column. Unless documented otherwise:

- Null text is treated as an empty string. Texts are always processed in full.
- Per-document operators return one row per input row, regardless of id. They preserve the other columns, except
  those that have the same name as an output column.
- Cross-document operators return only their output columns. They drop rows with a null id and deduplicate by id,
  keeping the lexicographically greatest text.
- Empty input produces an empty result with the usual schema.
- Words and n-grams are identified by 64-bit hashes.
"""

"""Text corpus preparation for language-model training: extraction, filtering, deduplication, mixing and packing.

Operators accept any DataFrame with the columns listed in their docstrings, usually an integer ``doc_id`` and
``text``. Operators that return their input rows preserve all other columns, regardless of name; an output column
overwrites an input column of the same name.
"""

"""Text corpus preprocessing for language model training.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Per-document operators return every
input row, including duplicates, and add their results as new columns. Other columns pass through
unchanged, unless a result column with the same name overwrites them.

Nothing else in the library imports this package, so its dependencies are optional.
"""

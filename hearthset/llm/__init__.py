"""Prepare a text corpus for language-model training.

Per-document operators are column functions and leave all other columns unchanged.
Cross-document operators take a DataFrame with ``doc_id`` and ``text`` and ignore its other columns,
regardless of their names. In all operators, null text is treated as empty, ids may be null or
duplicated, texts are never truncated, and empty input produces an empty DataFrame.

Nothing else in the library imports this package.
"""

"""Text corpus and embedding preprocessing for LLM training. See README.md in this directory.

Text operators take a DataFrame with ``doc_id`` and ``text``; vector operators take one with
``vec_id`` and ``embedding``. Other columns are ignored or passed through unchanged, regardless of
name. Empty input produces empty output. Nothing else in the library depends on this package.
"""

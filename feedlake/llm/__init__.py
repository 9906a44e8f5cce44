"""Corpus preparation for language-model training: deduplication, filtering, mixing, packing, search and storage.

The operators' Python code runs in tasks, so the executors need this package:
install it there, or ship it with ``--py-files``.
"""

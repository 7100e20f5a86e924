"""Preparing text corpora for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text`` and any other
columns): near-duplicate and exact-duplicate detection, line deduplication, document fingerprints,
secret scans, toxicity scores, tokenisation, token counts, sharding and sequence packing.
:mod:`screenwright.llm.jobs` applies them to the tables of a folder.
"""

"""Corpus preparation for language-model training: filtering, deduplication, scoring, tokenisation and packing.

Most operators take a DataFrame with ``doc_id`` and ``text``; ``corpus`` defines the columns for pages, conversations
and embeddings. Null text is treated as empty, and an output column overwrites an input column of the same name. Token
ids are stored as one binary value per row of little-endian unsigned 32-bit integers, which
``numpy.frombuffer(ids, "<u4")`` reads without copying.

Nothing else in the library imports this package.
"""

"""Preparation of text corpora for language-model training.

Operators work on a table of documents (by default ``doc_id`` and ``text``):
language identification, near-duplicate and repeated-passage removal,
benchmark decontamination, secret scans, quality rules and votes, URL rules,
tokenisation and sharding.
"""

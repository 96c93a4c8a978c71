"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents: duplicate lines,
exact and near duplicates, token counts, toxicity, benchmark overlap, token
files, byte-pair encoding, quality and language.  ``jobs`` applies them to the
tables of a folder.
"""

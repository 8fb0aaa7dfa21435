"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents or conversations;
``jobs`` applies the operators to a folder of tables.
"""

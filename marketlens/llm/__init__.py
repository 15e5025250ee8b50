"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents; its docstring says
what the operator does with nulls, empty texts, repeated rows and ties.
``queries`` applies the operators to the tables in a folder.
"""

"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents; :mod:`spark_enrich.llm.queries`
applies them to the tables of a folder.
"""

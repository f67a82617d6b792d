"""Preparing text for language-model training: tokenising, language and
quality scoring, near-duplicate removal, packing, URL and page cleaning, and
vector search.

Each module holds one operator with a general interface over DataFrames;
:mod:`larder.llm.queries` applies them to a folder of tables.
"""

"""Text operators that prepare a document corpus for training language models.

Each module holds one operator; :mod:`fraudlens.llm.queries` applies them to the
tables of a data folder. Nothing outside this package imports it.
"""

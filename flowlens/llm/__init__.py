"""Preparing text documents as language-model training data.

Operators take a DataFrame of documents (``doc_id``, ``text`` and any other
columns) and return their findings: spans, groups, packed sequences, files.
:mod:`flowlens.llm.queries` holds one function per named job over a folder of
tables.  Python code runs in Arrow batches inside Spark tasks; nothing that
grows with the corpus passes through the driver.
"""

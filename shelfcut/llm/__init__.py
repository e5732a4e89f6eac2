"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own general interface and, beside it, the
job that runs the operator over the tables of a folder.  Jobs take a session and
the folder and return one row per document, conversation or query vector.
"""

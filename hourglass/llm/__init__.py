"""Operators that prepare large text corpora for training language models.

Every operator takes a table of documents (``doc_id``, ``text`` and whatever else
it holds), reads only the columns it needs and works on whole texts.  Nothing
outside this package imports it.
"""

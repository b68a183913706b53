"""Preparation of text corpora for training language models.

Operators take a ``documents`` table (``doc_id``, ``text``, ``lang``, ``source``) and
return DataFrames.  Extra input columns never clash with an operator's own: each
operator selects the columns that it reads.
"""

"""Preparing text corpora for training language models.

Each module holds one operation on a table of documents (``doc_id``,
``text``, ``lang``, ``source``, ``n_chars``) or web pages.
:mod:`gridlake.llm.queries` applies them with production settings.
"""

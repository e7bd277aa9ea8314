"""Preparation of text corpora for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text``,
``lang``, ``source``) and a query function ``(spark, folder)`` that applies it to
the stored tables. Nothing outside this subpackage imports it.
"""

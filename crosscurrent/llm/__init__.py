"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Nothing else in the library
imports this subpackage. It requires ``tokenizers``, ``xxhash`` and ``zstandard`` on the executors.
"""

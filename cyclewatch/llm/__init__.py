"""Prepare a text corpus for training language models.

The operators take DataFrames of documents (`doc_id`, `text`, ...) or of vectors (`vec_id`,
`embedding`, ...), and `jobs` applies them to the tables in a data folder. Nothing else in the library
depends on this subpackage.
"""

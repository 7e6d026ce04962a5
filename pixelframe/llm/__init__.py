"""Prepare text corpora for training language models: filter, deduplicate, pseudonymise, score and tokenise them.

A *corpus* is any DataFrame with a long ``doc_id`` column and a string ``text`` column. Throughout this package, null
text is treated as empty, invalid UTF-8 bytes are treated as U+FFFD, and texts are never truncated.
"""

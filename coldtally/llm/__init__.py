"""Operators that turn a corpus of documents into training data for language models.

All operators treat null text as empty, process texts without truncation and handle duplicate rows
as separate rows. Added columns replace existing columns of the same name; all other columns are
preserved. Intermediate tables are written to the session's shared checkpoint directory.
"""

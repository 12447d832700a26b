"""Operators that prepare text for training language models: removal of repeated text, scoring,
tokenization and archives. Nothing else in the library imports this package."""

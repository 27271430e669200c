"""Operators that turn a corpus of documents and conversations into language-model training data."""

"""Operators that prepare text, page and embedding tables for language-model training."""

"""Operators that prepare a text corpus for training: filtering, deduplication, mixing, tokenizing, search."""

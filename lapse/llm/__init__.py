"""Operators that prepare text for training language models: tokens, filters, duplicates, packing and search."""

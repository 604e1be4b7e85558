"""Preparation of language-model training data: cleaning, de-duplication, encoding and packing of text."""

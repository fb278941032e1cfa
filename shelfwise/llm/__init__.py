"""Operators for preparing language-model training data: formatting, tokens, filters, duplicates, mixing."""

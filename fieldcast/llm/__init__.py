"""Operators for preparing text corpora: archives, filters, de-duplication, tokens and chat formats."""

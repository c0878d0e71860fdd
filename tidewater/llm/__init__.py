"""Operators that clean and prepare text corpora: deduplication, language, contamination, secrets, tokens, archives."""

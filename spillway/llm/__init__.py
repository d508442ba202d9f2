"""Operators that prepare training text for language models: scoring, deduplication, decontamination, mixing, archives and search."""

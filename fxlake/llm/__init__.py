"""Operators that prepare training text: identify, filter, deduplicate, clean and mix documents."""

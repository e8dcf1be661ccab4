"""Operators for preparing language-model training text: cleaning, near-duplicate
search, tokenising, sharding and chat formatting."""

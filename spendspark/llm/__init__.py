"""Text preprocessing for language model training: filtering, deduplication, tokenisation and packing.

Most operators take a documents DataFrame with an integer ``doc_id`` column and a ``text`` column. All of them
treat null text as empty, return empty output for empty input, never truncate text, and are unaffected by
extra columns, regardless of their names. Each operator documents how it handles null ids, ties and
duplicate rows. Nothing else in the library imports this package.
"""

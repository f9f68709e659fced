"""Text preprocessing for language-model training: filtering, deduplication, search, mixing, packing and sharding.

Each operator's module also defines a query that applies it to a full dataset table. All operators process texts of any
length without truncation and return empty output for empty input. Operators that add columns overwrite existing columns
of the same name and pass through all others, regardless of name. Each documents its handling of nulls, ties and
duplicate rows.
"""

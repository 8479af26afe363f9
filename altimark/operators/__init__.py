"""Generic DataFrame operators: keep-first dedup, surrogate keys, similarity and rule joins."""

"""Operators that turn a text corpus into training data for language models.

Texts are never truncated, regardless of length; only batches of texts are split.
Operators read only the columns they name, so extra input columns never collide with their own, and
empty input produces empty output. Each operator documents how it handles nulls, ties and duplicates.

Nothing else in the library depends on this package.
"""

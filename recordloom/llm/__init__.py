"""Text preprocessing for language model training: filtering, deduplication, data mixing and storage formats.

Nothing else in the library depends on this package.
"""

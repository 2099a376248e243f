"""Text preprocessing for LLM training: filtering, deduplication, token counting and packing.

Operators read only their documented columns, usually `doc_id` and `text`, and ignore all others
regardless of name. No other part of the library depends on this package.
"""

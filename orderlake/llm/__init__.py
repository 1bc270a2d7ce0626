"""Text preprocessing for language models: extraction, filtering, deduplication, tokenization, packing and search.

Conventions shared by all operators:

- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD. Input text is never truncated.
- IDs may be null or duplicated. Each row is a separate document, so a repeated row is an ordinary duplicate.
- Operators that add columns overwrite existing columns of the same name and preserve all others.
- Empty input produces an empty result with the usual schema.
"""

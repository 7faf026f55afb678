"""Text corpus preprocessing for language model training.

Covers filtering (``quality_rules``, ``quality_classifier``, ``licenses``), deduplication (``line_dedup``,
``near_dedup``, ``embedding_dedup``), tokenization and packing (``byte_bpe``, ``packing``) and storage
(``token_store``, ``warc``). The rest of the library does not depend on this package.

Operators take their input column names as arguments. Unless documented otherwise, an operator
preserves all rows and columns, overwrites input columns that share a name with its outputs, treats
null text as an empty string, and returns an empty DataFrame for empty input.
"""

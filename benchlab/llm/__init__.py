"""Operators that turn a corpus of documents into training data: cleaning,
deduplication, language identification, tokenization, packing, chat formatting
and exact vector search. Nothing else in the library depends on them."""

"""Operators that prepare a text corpus for training a language model.

They take DataFrames with `doc_id` and `text` (web pages: `page_id`, `url` and `html`). A *word* is a
sequence of characters other than space and U+0009 to U+000D; null text has no words. Extra input
columns do not affect results: an operator either drops them or passes them through, and an output
column overwrites any input column of the same name.
"""

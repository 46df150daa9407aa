"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

All operators in this package follow these conventions:

- A *word* is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
- Null text is treated as an empty string, and empty input produces an empty result.
- Operators that append columns overwrite input columns with the same names and leave all others unchanged.
"""

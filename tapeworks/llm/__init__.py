"""Operators that prepare text for training language models.

They deduplicate, filter, redact, tokenize, format and pack text. ``jobs`` applies each operator to
a directory of tables. Nothing else in the library depends on this package.

All operators handle edge cases the same way, unless their docstring adds to these rules:

- Null text is treated as empty. Text is read in full, regardless of length.
- Reports have one row per input row, including rows with null or duplicate IDs.
- Only the specified columns are read. Filters pass all others through, regardless of name.
- Empty input produces an empty result with the usual schema.
"""

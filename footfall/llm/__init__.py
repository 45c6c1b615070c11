"""Operators that turn raw text, web pages and chat logs into training data for language models.

Nothing else in the library depends on this package. Unless an operator documents otherwise:

* Null text is treated as an empty string, and text is always processed in full.
* Each input row produces one output row, including duplicates and rows with null ids.
* Added columns overwrite input columns of the same name. Other columns are preserved.
* Empty input produces an empty result with the usual output schema.
"""

"""Operators that turn raw text and web pages into training data for language models.

Unless documented otherwise, each operator takes a DataFrame with `doc_id` and `text` and handles edge cases as follows:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Each input row produces one output row. Rows with the same id and text get the same result, and rows with
  the same id but different text are evaluated independently.
- Null ids are preserved. When ids are used as a tiebreaker, nulls rank last.
- Other columns are passed through, except that an output column overwrites an input column of the same name.
- Empty input produces an empty DataFrame with the usual output schema.
"""

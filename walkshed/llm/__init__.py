"""Operators that turn web pages, raw text and embeddings into training data for language models.

Each takes a DataFrame with a ``text``, ``html`` or ``embedding`` column and returns it with result
columns appended. Unless an operator documents otherwise:

- null text is treated as an empty string, and long text is never truncated;
- each input row produces one output row, even with null ids or duplicate rows;
- other columns pass through, but a column with the same name as an output column is overwritten;
- empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""

from walkshed.operators.frames import register_module_by_value

register_module_by_value(__name__)

"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library imports this package. Its operators follow these conventions:

- Null text is treated as an empty string, and texts are always processed in full.
- Document IDs are integers. Each operator documents how it handles null and duplicate IDs.
- Operators that add columns preserve all other columns, but overwrite an input column with the same name.
- An empty input produces an empty result with the usual schema.
- Intermediate results are written to the shared scratch directory and all randomness is hash-based, so failed tasks
  can be retried.
"""

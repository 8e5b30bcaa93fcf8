"""Operators: positional binding, latest-reply selection and the table load strategies."""

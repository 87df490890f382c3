"""Operators that prepare text, tokens and vectors for language-model training."""

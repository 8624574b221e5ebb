"""Operators that prepare text for language-model training, on documents of any volume."""

"""Operators that prepare text for language-model training; each module holds one operator."""

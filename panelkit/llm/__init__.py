"""Operators that prepare a training corpus: filtering, de-duplication, mixing, formatting, search and encoding."""

"""Operators that prepare text and page collections for training language models."""

"""Operators that turn a web-scale document table into training data."""

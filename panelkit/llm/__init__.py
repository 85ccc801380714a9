"""Operators that prepare text corpora for training language models, at cluster scale.

Each module holds one operator with its own parameters and outputs; ``jobs`` applies them to the tables
below a folder. Nothing outside this subpackage imports it.
"""

"""Operators that prepare a text corpus for training a language model.

See README.md in this directory for each operator's behavior and cost. Nothing else in the library
imports this package.
"""

"""Operators that turn a raw text corpus into training data.

Each module holds one operator with its own general interface, and the query
that applies it with production settings to the tables of a data folder.
"""

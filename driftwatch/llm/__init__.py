"""Preparation of text corpora for training language models.

Each module holds one operator: it takes and returns DataFrames, accepts extra
columns, and gives nulls, empty texts, repeated rows and empty tables a defined
result (see its docstring). ``queries`` applies them to the tables of a folder.
"""

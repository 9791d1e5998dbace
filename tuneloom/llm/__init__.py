"""Operators that turn a web-scale text corpus into pretraining data.

Every operator reads the full text of every row. Unless its docstring says otherwise, each input row is one
document, even if its id is null or duplicated; null text is treated as an empty string; empty input produces
empty output; and columns not passed to an operator never affect it, regardless of their names.
"""

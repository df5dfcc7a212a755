"""Prepare text for language model training: extract, archive, filter, deduplicate, format and tokenize.

Operators are DataFrame-to-DataFrame functions. Those that add columns preserve all input rows and
all other columns; an input column with the same name as an added column is replaced.
Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
"""

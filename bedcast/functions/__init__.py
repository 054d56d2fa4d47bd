"""Column expressions: parsing of raw text, calendar encodings, rounding rules.

Every function takes and returns ``Column`` objects built from Spark's own functions, so
they stay inside whole-stage code generation.
"""

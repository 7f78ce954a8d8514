"""Text corpus preparation for language model training: filtering, deduplication, mixing and formatting.

Operators are DataFrame-to-DataFrame transformations; `queries` applies them to a directory of tables.
Functions named `with_...` add columns to their input, overwriting existing columns of the same name. Any
other extra columns, regardless of name, are passed through or ignored and never affect the result.
"""

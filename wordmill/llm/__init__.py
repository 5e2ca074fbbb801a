"""Operators that prepare training data for language models: filters, audits, deduplication, mixing and more.

Each operator takes the names of its input columns. Operators that pass their input through overwrite any column with
the same name as a result column; all others ignore the columns they do not read. IDs are integers.
"""

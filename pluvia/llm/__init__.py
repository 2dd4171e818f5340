"""Preparing text corpora for language-model training, as Spark DataFrame jobs.

Each operator takes a DataFrame and adds one struct column, named by its ``into`` argument,
that holds everything it found for the row; a column of that name is replaced, all others
pass through untouched. The ``*_report`` functions apply an operator to a folder of tables.
"""

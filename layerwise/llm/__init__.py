"""Operators for preparing language-model training data.

Each module holds one operator with its own general interface, and a job of (spark, folder) that
applies it to a whole table. Nothing outside this package imports it.
"""

"""Operators that prepare text collections for language-model training.

Each module holds one operator with a DataFrame-in, DataFrame-out interface; `jobs`
applies them to whole tables. Nothing else in the library imports this package.
"""

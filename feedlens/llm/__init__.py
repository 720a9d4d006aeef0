"""Preparing text corpora for language-model training: filters, de-duplication, scoring and mixing.

Each module holds one operation as functions from DataFrame to DataFrame; ``queries`` applies them to
whole tables. Nothing outside this package imports it.
"""

"""Operators that prepare text corpora for language-model training.

Each module holds one operator that works on any DataFrame with the columns it
names; ``queries`` applies them to a folder of tables.
"""

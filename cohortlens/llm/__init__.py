"""Operators that turn a crawl of documents into training data for language models.

Every operator takes DataFrames and column names and returns DataFrames; the
jobs in ``jobs.py`` apply them to the tables of a data folder.
"""

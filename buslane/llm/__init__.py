"""Operators for preparing text corpora, and the queries that apply them to the corpus tables."""

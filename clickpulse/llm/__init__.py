"""Operators that prepare text corpora for language-model training, as functions from DataFrames to a DataFrame."""

"""Operators for preparing language-model training data: packing, quality rules,
deduplication, toxicity scoring, tokenisation, resharding, web archives and vector search.

Every operator takes DataFrames and column names, reads only the columns it names and
returns a DataFrame, so extra or clashing columns in the input never matter.
"""

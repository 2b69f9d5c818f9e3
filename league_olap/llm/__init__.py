"""Preparing text corpora for language models: search, tokenizing, chat formatting,
decontamination, language identification, scoring, deduplication and toxicity.

Every operator takes DataFrames and returns a DataFrame. It reads only the columns that
it names, so further columns of an input, whatever they are called, never disturb it.
"""

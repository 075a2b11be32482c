"""Operators that turn a raw text corpus into training data.

Each module holds one operator on DataFrames: language identification, toxicity, document
fingerprints, near-duplicate search over texts and vectors, URL filtering, licence scans,
n-gram language-model scores, source mixing and sequence packing. ``queries`` applies
them to the tables of one folder. Nothing else in the library imports this package.
"""

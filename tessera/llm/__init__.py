"""Preparing text corpora for language-model training: cleaning, de-duplication, search, sharding and packing."""

"""Preparing text corpora for training language models: identifying languages, removing near
duplicates and benchmark leaks, finding personal data and licences, counting and packing
tokens, sharding, vector search and web archives."""

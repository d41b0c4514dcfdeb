"""Preparing text corpora for language-model training.

Each module holds one operator on documents, vectors or pages: mixing sources
to target weights, nearest neighbours, a quality classifier, token counts, main
text of web pages, SimHash near-duplicates, repeated passages, MinHash
fingerprints, a hidden Markov language model, and packing into fixed windows.
``queries`` applies them to a folder of tables.
"""

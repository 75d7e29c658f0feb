"""Preparing text corpora for training language models.

De-duplication (embeddings, byte suffixes, word windows, SimHash), toxicity scoring, language
identification, benchmark decontamination, tokenisation, chat rendering and training-order
shards. Every module is used on its own; ``corpus_pipeline.py`` chains some of them.

Functions take the columns they need (``doc_id, text`` and so on) and ignore all others.
"""

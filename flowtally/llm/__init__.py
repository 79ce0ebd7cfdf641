"""Preparation of text, web and embedding corpora for language-model training."""

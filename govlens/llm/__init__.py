"""Preparation of text corpora for language-model training: cleaning, scoring, deduplication,
decontamination, tokenizing, fingerprints, page extraction and web archives."""

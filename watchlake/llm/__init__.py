"""Preparing text corpora for language-model training: deduplication, decontamination,
classification, secret scans, mixing, chat formatting and web archives."""

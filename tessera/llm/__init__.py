"""Preparing text corpora for language models: sharding, deduplication,
decontamination, quality rules, tokenization, secret scans, chat examples."""

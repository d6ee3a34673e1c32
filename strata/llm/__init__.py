"""Preparation of text corpora for training language models: duplicate and
leak removal, filters, source mixing, chat formatting and token files."""

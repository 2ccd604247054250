"""Operators for preparing text to train language models: counting, storing, mixing, filtering."""

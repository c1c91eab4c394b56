"""Operators that prepare text, chat and embedding tables for language-model
training: mixing, token counts, language identification, near-duplicate
search, decontamination, secret and licence scans and chat formatting."""

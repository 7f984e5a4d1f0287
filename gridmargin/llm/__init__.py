"""Preparation of text for language-model training: identification, de-duplication, privacy, packing."""

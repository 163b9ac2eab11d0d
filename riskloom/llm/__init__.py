"""Preparation of language-model training data: extraction, de-duplication, filtering, tokens, search and scoring."""

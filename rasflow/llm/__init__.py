"""Operators for preparing language-model training data: packing, de-duplication, filtering and scoring."""

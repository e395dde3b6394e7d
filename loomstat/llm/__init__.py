"""Preparation of text and vectors for model training: filters, near-duplicate
and repeated-passage removal, decontamination, mixing and token output."""

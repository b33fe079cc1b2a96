"""Distributed cross-validated training: all folds share each pass over the data."""

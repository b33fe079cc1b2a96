"""Restartable end-to-end jobs that handle their own input and output."""

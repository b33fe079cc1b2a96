"""Readers and writers: tables, CSV, configs, manifests and stored results."""

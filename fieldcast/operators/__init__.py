"""Reusable DataFrame steps: de-duplication, windows, features, sampling and models."""

"""Readers for the input tables and the broker feed."""

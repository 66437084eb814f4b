"""Repeat-purchase prediction."""

"""Transcripts, replies and sessions of the shop's assistant."""

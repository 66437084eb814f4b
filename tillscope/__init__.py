"""Tillscope: Spark jobs for an online shop's orders, reviews, catalog and chat logs."""

__version__ = "0.1.0"

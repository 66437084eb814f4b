"""Generic DataFrame transformations with no retail-specific logic."""

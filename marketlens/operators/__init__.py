"""Reusable series operators: positions and windows, gap repair, indicators,
resampling, as-of lookups and direction classifiers."""

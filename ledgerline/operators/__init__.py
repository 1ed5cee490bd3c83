"""Reusable DataFrame steps: de-duplication, cleaning, quality and quantiles."""

"""Epidemiological, clinical and cost analyses of the typed records."""

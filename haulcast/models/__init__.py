"""Delay models, and tuning of the manually configured route grades and severity thresholds."""

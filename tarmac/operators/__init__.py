"""Reusable DataFrame steps: cleaning specs, joins and rankings, data quality, sketches, graphs, seasons."""

"""Read-only reports and analyses over the exported tables."""

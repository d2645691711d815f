"""Maintenance plans. Each atomically publishes modified copies of tables."""

"""Batch jobs that profile, clean, model, load and export the sales data."""

"""Data repair, scoring, segmentation and forecasting models, trained only on pre-cutoff data."""

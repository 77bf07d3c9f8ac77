"""Statistical and machine learning models for sensors and alerts."""

"""Clustering, forecasting and classification models trained on the records."""

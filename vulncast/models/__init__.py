"""Classifiers: a random forest for forecasting and gradient-boosted trees for individual records."""

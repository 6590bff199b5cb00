"""Demand models, forecasting and evaluation experiments."""

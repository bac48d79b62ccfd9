"""Forecasting models. Fitting reads all training rows; only bounded summaries are collected."""

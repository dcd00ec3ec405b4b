"""Forecasting and ML models. Fitting runs in Spark; only parameters are collected to the driver."""

"""Reusable DataFrame operators: calendar, sales cleaning, series, forecasting and text."""

"""Airline, passenger and membership analytics beyond the standard reports."""

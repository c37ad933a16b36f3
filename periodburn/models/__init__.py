"""Predictive models and forecasts for the period closing process."""

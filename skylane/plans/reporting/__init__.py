"""Dashboard feeds built from the route impact and route coordinate tables."""

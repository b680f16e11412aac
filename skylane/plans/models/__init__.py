"""Predictive and descriptive models fitted with Spark ML on the stored tables."""

"""The route impact table: monthly delays, traffic and epidemic sums per carrier and route."""

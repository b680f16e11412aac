"""Audits of keys and names that silently drop or multiply rows in the route joins."""

"""Marketplace pipeline: nine CSV exports to bronze text tables, typed silver
tables, and gold reports on delivery punctuality and seller performance."""

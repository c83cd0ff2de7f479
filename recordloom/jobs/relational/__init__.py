"""Filters, joins, aggregations and sorts over the school and shop tables."""

"""Row filters, joins, ranking and aggregates shared by the funnel plans."""

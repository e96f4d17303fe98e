"""DataFrame-to-DataFrame operators: cleansing, joins, windows, aggregates and checks."""

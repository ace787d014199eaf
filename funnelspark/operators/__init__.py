"""DataFrame-level building blocks: cleaning, joins, the rate kernel,
transitions, setbacks, data quality and absorbing chains."""

"""Table-building jobs: cleaning, star schema, checks, reports and refreshes."""

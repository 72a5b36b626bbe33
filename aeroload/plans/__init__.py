"""Plans: load specifications, the warehouse refresh and the reports."""

"""Competition-results warehouse on Spark: clean, link and score results, then report on them."""

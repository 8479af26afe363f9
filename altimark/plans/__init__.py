"""Jobs that compose the operators: cleaning, reconciling, dimensions, fact and reports."""

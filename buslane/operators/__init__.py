"""DataFrame-in, DataFrame-out operators: cleaning, validation, reports and analyses."""

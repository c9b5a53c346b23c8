"""DataFrame-in, DataFrame-out operators of the dashboard's analyses."""

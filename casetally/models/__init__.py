"""Statistical models of individual time series, similarity between series, and the factors underlying the totals."""

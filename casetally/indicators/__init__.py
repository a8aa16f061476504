"""Epidemic indicators: state-level trends, cross-state comparisons and the geographic distribution of cases."""

"""Whole jobs built from the operators: captures, series and the query jobs."""

"""Ordering, join and aggregation utilities that stay distributed under data skew."""

"""Compositions of operators: warehouse layers, reports and analytics."""

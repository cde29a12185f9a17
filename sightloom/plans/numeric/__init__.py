"""Clustering, regression and classification on numeric data in text files."""

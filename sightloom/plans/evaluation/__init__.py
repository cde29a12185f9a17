"""Evaluation reports computed from logged model outputs."""

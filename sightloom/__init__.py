"""Spark data pipelines for image, video, caption and chat models."""

__version__ = "0.1.0"

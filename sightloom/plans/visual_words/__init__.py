"""Codebooks of local descriptors and bag-of-visual-words image classification."""

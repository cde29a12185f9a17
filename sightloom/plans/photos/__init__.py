"""Cataloguing, preprocessing and pixel-based training for photos organised in class folders."""

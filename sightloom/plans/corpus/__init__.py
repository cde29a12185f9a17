"""Token statistics of a text corpus."""

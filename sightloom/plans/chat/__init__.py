"""Jobs that process the request log of a chat and image service."""

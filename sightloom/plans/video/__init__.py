"""Key frame extraction and template-based object detection in videos."""

"""Jobs that process the web gateway's request log."""

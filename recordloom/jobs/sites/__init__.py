"""Jobs that process the Markdown pages of documentation sites."""

"""Jobs that hash, sign, verify and deduplicate content."""

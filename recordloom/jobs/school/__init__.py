"""Jobs that define, load, validate and maintain the school tables."""

"""Jobs that move tables between formats and systems."""

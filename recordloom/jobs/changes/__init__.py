"""Jobs that process client-submitted entity graphs and apply bulk changes to stored orders."""

"""Statistical models of city and station temperatures."""

"""Jobs that turn a web-scale text corpus into training data for language models."""

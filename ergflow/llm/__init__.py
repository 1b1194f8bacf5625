"""Training-data preparation for language models: document operators and their queries."""

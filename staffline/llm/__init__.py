"""Text-corpus operators for preparing language-model training data."""

"""Models fitted to the cleaned transactions."""

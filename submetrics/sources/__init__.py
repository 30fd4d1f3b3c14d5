"""Reading and writing the platform's tables."""

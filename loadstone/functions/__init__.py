"""Column expressions for text, timestamps, numbers, arrays, CSV lines, JSON and XML."""

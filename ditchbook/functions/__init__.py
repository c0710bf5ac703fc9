"""Column expressions for text, timestamps, URLs, street addresses, JSON and HTML."""

"""Column expressions for text, numbers, timestamps and model pre- and post-processing."""

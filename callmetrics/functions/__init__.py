"""Native column expressions (no UDFs) for text, timestamps, billing and parsing raw values."""

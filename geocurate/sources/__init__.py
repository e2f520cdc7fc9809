"""Reading snapshot layers and filing them in the dated archive."""

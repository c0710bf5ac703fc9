"""Table I/O and decoders for landed responses and scraped pages."""

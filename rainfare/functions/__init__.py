"""Column expressions: dates, durations, exact rounding, code decoding, bands."""

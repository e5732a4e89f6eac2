"""Column expressions: rounding, packed-string decoding, hierarchy helpers."""

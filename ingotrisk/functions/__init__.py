"""Column expressions: text parsing, unit conversion, instrument keys and series arithmetic."""

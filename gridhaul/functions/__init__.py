"""Column expressions for parsing, hostnames, unit conversion, dates and network element names."""

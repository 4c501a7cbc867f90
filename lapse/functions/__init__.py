"""Column expressions: time parsing, binning and schema-driven column lists."""

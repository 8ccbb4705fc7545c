"""Column expressions: the reporting calendar and UTC day arithmetic."""

"""Column expressions: cell parsers, label rules, percent arithmetic, CSV fields and HTML text."""

"""Column expressions for exact rounding, parsing, date arithmetic and labelling rules.

Inputs are column names or SQL expression strings.
"""

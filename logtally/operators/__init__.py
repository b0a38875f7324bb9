"""DataFrame-to-DataFrame operators: parsing, imports, periods and reports."""

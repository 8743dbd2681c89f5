"""Column builders: borrower key, cleaning rules, scoring rules and cards."""

"""Column expressions shared by all jobs: dates, business predicates and money formulas."""

"""Column helpers: grading, rounding and ordered-sequence numbering."""

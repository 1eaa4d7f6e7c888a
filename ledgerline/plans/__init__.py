"""Models and reports: compositions of operators over the billing tables."""

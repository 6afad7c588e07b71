-- with: quality_issues
SELECT source, negative_quantities, zero_quantities FROM quality_issues

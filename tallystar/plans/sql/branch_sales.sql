SELECT * FROM {row_outcomes(branch_rows)} WHERE outcome IN ('sold', 'returned')

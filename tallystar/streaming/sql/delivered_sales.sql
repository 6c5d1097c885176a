SELECT * FROM {row_outcomes(delivered_rows)} WHERE outcome IN ('sold', 'returned')

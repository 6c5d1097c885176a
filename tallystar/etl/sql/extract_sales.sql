SELECT * FROM {row_outcomes(extract_rows)} WHERE outcome IN ('sold', 'returned')

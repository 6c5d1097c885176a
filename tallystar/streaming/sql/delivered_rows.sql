-- The deliveries in the shape that the cleaning statements take, with rows that were sent again only once.
SELECT DISTINCT '' AS run, arrival_no AS line_no, * EXCLUDE (arrival_no, delivery_id) FROM raw_deliveries

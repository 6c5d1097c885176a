"""Transform raw sales into a star schema, and prepare exported rows for loading into the warehouse."""

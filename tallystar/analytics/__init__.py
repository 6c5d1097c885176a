"""Customer, product, discount and daily revenue analytics on the star schema."""

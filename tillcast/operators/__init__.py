"""DataFrame transformations. None assumes that all rows for a product, a day or any other key fit in one task."""

"""Build per-customer features and labels from orders, line items, payments and reviews."""

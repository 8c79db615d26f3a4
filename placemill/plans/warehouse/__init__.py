"""The normalized warehouse: ten dimension tables, one fact table and a denormalized view."""

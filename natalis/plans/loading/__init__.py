"""Load deliveries into the warehouse as whole batches, CSV files, valid rows or single facts."""

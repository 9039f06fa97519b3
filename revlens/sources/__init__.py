"""Reading and writing the warehouse: parquet tables, CSV import and export, typed loads."""

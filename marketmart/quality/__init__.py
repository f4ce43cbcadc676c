"""Data quality: staging table checks, load audits and warehouse key integrity checks."""

-- The catalog, unchanged.
SELECT * FROM job_catalog

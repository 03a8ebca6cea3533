-- uses: fact_upsert
SELECT * FROM fact_upsert

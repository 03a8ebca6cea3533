-- uses: loadable_rows
SELECT row_number() OVER (ORDER BY min(source_row)) AS location_id, location_lga, location_state
FROM loadable_rows
GROUP BY location_lga, location_state

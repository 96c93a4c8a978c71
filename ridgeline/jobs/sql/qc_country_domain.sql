-- needs: silver_locations
SELECT min(cntry) AS cntry FROM silver_locations GROUP BY upper(rtrim(cntry, ' '))
ORDER BY upper(rtrim(min(cntry), ' ')) NULLS FIRST

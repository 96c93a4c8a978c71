-- needs: silver_categories
SELECT id, cat, subcat, maintenance FROM silver_categories
WHERE rtrim(cat, ' ') != trim(cat, ' ') OR rtrim(subcat, ' ') != trim(subcat, ' ')
   OR rtrim(maintenance, ' ') != trim(maintenance, ' ')

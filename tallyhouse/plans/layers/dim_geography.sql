-- uses: clean_sales
SELECT DISTINCT replace(upper('GEO-' || country || '-' || city), ' ', '_') AS geography_key,
    country, region, subregion, city
FROM clean_sales

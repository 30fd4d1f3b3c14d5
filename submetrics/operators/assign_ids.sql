-- Ad events numbered densely by time, then id.
SELECT row_number() OVER (ORDER BY impression_date NULLS FIRST, ad_impression_id NULLS FIRST) AS row_number,
       ad_impression_id, impression_date
FROM ad_impression

-- The site numbers of stores and distribution centres.
SELECT unnest([5, 6, 13, 18, 19, 25, 30, 35, 36, 37, 38, 43, 45, 50, 53, 56, 60, 72, 82, 85, 93, 96, 98,
               101, 108, 123, 131, 138, 139, 141, 142, 143, 183, 322])::VARCHAR AS location_id,
       'TIENDA' AS site_type
UNION ALL
SELECT unnest([2000, 2001, 2002, 3000, 3002, 9901, 9903, 9905, 9921, 9951, 9961, 9970])::VARCHAR, 'CD'

SELECT sector, count(DISTINCT industry) AS industries FROM dim_company WHERE is_current GROUP BY sector

SELECT market, count(*) AS companies FROM dim_company WHERE is_current GROUP BY market
